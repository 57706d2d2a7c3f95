"""Jobs over a tiny data folder the test writes itself (made-up users and films)."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from filmlake.operators import picker
from filmlake.plans import build, catalog, dashboard, enrich, picker as picker_jobs, staging
from filmlake.plans.context import FilmData
from filmlake.schemas import EXPORTS_SCHEMA, FILM_DOCS_SCHEMA
from filmlake.sources import marts as mart_store
from filmlake.sources import metadata

TS = dt.datetime


def doc(title, runtime=100, date="2001-05-01", vote=7.0, pop=10.0, genres=("Drama",), crew=None,
        cast=None, **extra):
    d = {"id": 1, "title": title, "runtime": runtime, "release_date": date, "vote_average": vote,
         "vote_count": 10, "popularity": pop, "original_language": "fr", "origin_country": ["FR"],
         "overview": "o", "poster_path": "/p.jpg", "backdrop_path": None,
         "genres": [{"id": 1, "name": g} for g in genres],
         "production_countries": [{"iso_3166_1": "FR", "name": "France"}],
         "spoken_languages": [{"english_name": "French", "iso_639_1": "fr", "name": "Français"}]}
    if crew is not None or cast is not None:
        d["credits"] = {"crew": crew or [], "cast": cast or []}
    d.update(extra)
    return json.dumps(d)


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))
    all5 = ["watched.csv", "ratings.csv", "diary.csv", "watchlist.csv", "likes/films.csv"]
    exports = [
        (1, 10, "uploads/a/filmlog-ann-1", TS(2024, 1, 1), all5),
        (2, 10, "uploads/b/filmlog-ann-2", TS(2024, 6, 1), all5),   # latest of user 10
        (3, 20, "uploads/c/export (1)", TS(2024, 3, 1), all5[:3]),  # user 20: no watchlist, likes
        (4, 30, "uploads/d/filmlog-cid-1", TS(2024, 2, 1), all5),   # user 30 has no rows at all
    ]
    spark.createDataFrame(exports, EXPORTS_SCHEMA).write.parquet(f"{root}/exports.parquet")
    watch = [
        (10, 1, "2023-05-01", "Old Film", "1999", "u0"),            # only in the older export
        (10, 2, "2024-01-01", "Alpha", "2001", "u1"),               # Monday
        (10, 2, "2024-01-01", "Alpha", "2001", "u1"),               # exact repeat
        (10, 2, "2024-01-03", "Alpha", "2001.0", "u1"),
        (10, 2, "bad", "Nulled", None, "u2"),                       # null year, bad date
        (10, 2, " 2024-1-7", "NA", "2010", "u3"),
        (20, 3, "2024-02-02", "Alpha", "2001", "u1"),
        (20, 3, "2024-02-03", None, "2001", "u4"),
    ]
    spark.createDataFrame(watch, "user_id bigint, export_id bigint, entry_date string, film_name string, "
                          "film_year string, film_uri string").write.parquet(f"{root}/watch_log.parquet")
    ratings = [
        (10, 2, "2024-01-02", "Alpha", "2001", "4", "u1"),
        (10, 2, "2024-01-09", "Alpha", "2001", "5.0", "u1"),
        (10, 2, "2024-01-09", "Nulled", None, "2", "u2"),
        (10, 2, "2024-02-01", "NA", "2010", "", "u3"),
        (20, 3, "2023-12-31", "Alpha", "2001", "3", "u1"),
    ]
    spark.createDataFrame(ratings, "user_id bigint, export_id bigint, entry_date string, film_name string, "
                          "film_year string, rating string, film_uri string").write.parquet(f"{root}/rating_log.parquet")
    diary = [
        (10, 2, "2024-01-01", "Alpha", "2001", "4", "Yes", None, None, None, "", "u1"),
        (10, 2, "2024-01-03", "Alpha", "2001", None, "", None, None, None, "", "u1"),
        (10, 2, "2024-01-04", "Alpha", "2001", None, None, None, None, None, "", "u1"),
        (10, 2, "2024-01-05", "Alpha", "2001", None, "No", None, None, None, "", "u1"),
    ]
    spark.createDataFrame(diary, "user_id bigint, export_id bigint, entry_date string, film_name string, "
                          "film_year string, rating string, rewatch string, tags string, watched_date string, "
                          "review string, spoiler string, film_uri string").write.parquet(f"{root}/diary_log.parquet")
    common = "user_id bigint, export_id bigint, entry_date string, film_name string, film_year string, film_uri string"
    watchlist = [
        (10, 2, "2024-01-01", "Alpha", "2001", "u1"),
        (10, 2, "2024-01-01", "Beta", "1995", "u5"),
        (10, 2, "2024-01-01", "Beta", "1995", "u5"),
        (10, 2, "2024-01-01", "Nulled", None, "u2"),
        (20, 3, "2024-01-01", "Beta", "1995", "u5"),                # 3 lacks watchlist.csv
    ]
    spark.createDataFrame(watchlist, common).write.parquet(f"{root}/watchlist_log.parquet")
    spark.createDataFrame([(10, 2, "2024-01-01", "Alpha", "2001", "u1")], common) \
        .write.parquet(f"{root}/like_log.parquet")
    director = [{"id": 1, "name": "Dee", "job": "Director", "department": "Directing"},
                {"id": 2, "name": "Wri", "job": "Writer", "department": "Writing"}]
    cast = [{"id": 1, "name": "Émile Roux", "character": "", "order": 0},
            {"id": 2, "name": "Tenth", "character": "x", "order": 10}, {"id": 3, "name": "NoOrder"}]
    docs = [
        ("Alpha", 2001, 100, doc("Alpha", runtime=142.5, crew=director, cast=cast), TS(2023, 1, 1)),
        ("Alpha", 2001, 101, doc("Alpha", runtime=90, vote=0.0), TS(2022, 1, 1)),        # older fetch
        ("Nulled", None, 200, doc("Nulled", runtime=None, pop=None, genres=()), TS(2023, 1, 1)),
        ("Beta", 1995, 300, doc("Beta", runtime=200, date="1995-02-30", vote=8.0, crew=director), TS(2023, 1, 1)),
        ("Other", 2010, 400, doc("NA", date="2010-03-03", pop=5.0), TS(2023, 1, 1)),
        ("Other2", 2010, 401, doc("NA", date="2011-03-03", pop=50.0), TS(2023, 1, 1)),
    ]
    spark.createDataFrame(docs, FILM_DOCS_SCHEMA).write.parquet(f"{root}/film_docs.parquet")
    return root


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=repr)


def test_current_rows_follow_latest_export(spark, small_dir):
    cur = {(r.user_id, r.file): (r.latest_export_id, r.n_rows) for r in staging.current_logs(spark, small_dir).collect()}
    assert cur[(10, "watched.csv")] == (2, 5)
    assert cur[(20, "watchlist.csv")] == (3, 0)      # file absent from the latest export
    assert cur[(30, "watched.csv")] == (4, 0)
    assert len(cur) == 15


def test_staging_keeps_text_and_nulls_bad_values(spark, small_dir):
    w = rows(staging.stg_watched(spark, small_dir), "user_id", "watch_date", "movie_title", "release_year")
    assert (10, None, "Nulled", None) in w
    assert (10, dt.date(2024, 1, 7), "NA", 2010) in w
    assert w.count((10, dt.date(2024, 1, 1), "Alpha", 2001)) == 2
    d = rows(staging.stg_diary(spark, small_dir), "is_rewatch")
    assert d == sorted([(True,), (False,), (None,), (False,)], key=repr)


def test_catalog_keeps_latest_fetch_and_rounds(spark, small_dir):
    c = {(r.movie_title, r.release_year): r for r in catalog.stg_catalog(spark, small_dir).collect()}
    assert c[("Alpha", 2001)].source_id == 100 and c[("Alpha", 2001)].runtime_minutes == 143
    assert c[("Beta", 1995)].release_date is None
    assert c[("Nulled", None)].genres == [] and c[("Nulled", None)].runtime_minutes is None
    cast = rows(catalog.mart_movie_cast(spark, small_dir), "name", "cast_order")
    assert cast == [("Émile Roux", 0)]


def test_two_null_rules(spark, small_dir):
    mm = {(r.movie_title, r.release_year): r for r in catalog.mart_movies(spark, small_dir).collect()}
    assert mm[("Nulled", None)].user_avg_rating is None            # plain equality
    assert mm[("Alpha", 2001)].user_avg_rating == 4.0 and mm[("Alpha", 2001)].user_max_rating == 5.0
    wm = rows(dashboard.watched_movies(spark, small_dir), "movie_title", "user_avg_rating")
    assert ("Nulled", 2.0) in wm                                    # null-safe


def test_kpis_defaults_and_branches(spark, small_dir):
    k = {r.user_id: r for r in dashboard.kpi_by_user(spark, small_dir).collect()}
    assert k[30].n_watched == 0 and k[30].mean_rating == 0.0 and k[30].rewatch_rate == 0.0
    assert k[30].niche_score == 0.0 and k[30].total_minutes == 0 and k[30].unit == "h"
    assert k[10].rewatch_rate == 25.0
    assert k[10].mean_rating == pytest.approx((4 + 5 + 2) / 3)
    assert k[10].total_minutes == 143 * 3          # 'NA' 2010 has no catalog row


def test_key_figures_of_all_users_together(spark, small_dir):
    row = dashboard.kpi_row(spark, small_dir).first().asDict()
    # Watched: 5 + 2 current rows.  Four of them are Alpha (143 minutes, popularity 10) and one is Nulled (neither known).
    assert row.pop("niche_score") == pytest.approx(100 * (1 - math.log10(11) / 2))
    assert row == {"n_watched": 7, "n_likes": 1, "mean_rating": (4 + 5 + 2 + 3) / 4, "rewatch_rate": 25.0,
                   "total_minutes": 4 * 143, "amount": 9.5, "unit": "h"}


@pytest.mark.parametrize("figures", [dashboard.kpi_by_user, dashboard.kpi_row])
def test_key_figures_read_watch_log_and_cache_once(spark, small_dir, figures):
    plan = figures(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    files = [line for line in plan.toString().split("\n") if "Relation [" in line]
    assert sum("json_data" in line for line in files) == 1
    # Watch and like log have the same columns, so there are two such relations.
    assert sum("film_uri" in line and "rating" not in line for line in files) == 2


def test_weekday_rows_sum_to_dated_rows(spark, small_dir):
    wd = dashboard.weekday_activity(spark, small_dir)
    per_user = {r.user_id: r.s for r in wd.groupBy("user_id").agg(F.sum("n").alias("s")).collect()}
    dated = {r.user_id: r.c for r in staging.stg_watched(spark, small_dir).filter("watch_date is not null")
             .groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    assert per_user == dated
    assert wd.filter("user_id = 10").count() == 7


def test_top_directors_pairs_credits_with_ratings(spark, small_dir):
    top = rows(dashboard.top_directors(spark, small_dir), "user_id", "name", "n", "mean_rating")
    # user 10: Alpha (rated twice) + Beta (unrated) -> 2 + 1 paired rows
    assert (10, "Dee", 3, 4.5) in top
    # user 20's latest export has no watchlist, so Beta is not among its films
    assert (20, "Dee", 1, 3.0) in top


def test_lookup_prefers_same_year_then_popularity(spark, small_dir):
    got = {(r.movie_title, r.release_year): (r.source_id, r.match_kind)
           for r in enrich.lookup_with_fallback(spark, small_dir).collect()}
    assert got[("Alpha", 2001)] == (100, "exact")
    assert got[("NA", 2010)] == (400, "exact")            # same year beats higher popularity
    assert got[("Nulled", None)] == (200, "title_only")
    assert ("Old Film", 1999) not in got                  # only in an older export


def test_positions_equal_brute_force(spark):
    data = [(u, f"t{i}", i % 3 or None) for u in (1, 2) for i in range(40)] + [(3, "only", 2000)]
    df = spark.createDataFrame(data, "user_id bigint, movie_title string, release_year int")
    got = picker.shuffled_candidates(df, "seed").collect()
    hashed = df.select("user_id", "movie_title", "release_year", picker.shuffle_hash("seed").alias("h")).collect()
    expect = {}
    for u in (1, 2, 3):
        ordered = sorted((r.h, r.movie_title, r.release_year) for r in hashed if r.user_id == u)
        expect.update({(u, i + 1): (t, y) for i, (_, t, y) in enumerate(ordered)})
    assert {(r.user_id, r.position): (r.movie_title, r.release_year) for r in got} == expect
    pick = {r.user_id: (r.movie_title, r.release_year) for r in picker.random_pick(df, "seed").collect()}
    assert pick == {u: expect[(u, 1)] for u in (1, 2, 3)}


def test_pick_filters_never_multiply(spark, small_dir):
    mart = catalog.mart_watchlist(spark, small_dir)
    g = picker_jobs.pick_by_genre(spark, small_dir, ["Drama", "Comedy"])
    assert g.count() <= mart.count()
    assert picker_jobs.pick_by_min_vote(spark, small_dir, 0.0).filter("vote_average is null").count() == 0
    actor = rows(picker_jobs.pick_by_actor(spark, small_dir, "ÉMILE|zdeněk"), "user_id", "movie_title")
    assert actor == [(10, "Alpha")]


def test_candidates_json_types(spark, small_dir):
    recs = [json.loads(r.value) for r in picker_jobs.candidates_json(spark, small_dir).collect()]
    beta = [r for r in recs if r["title"] == "Beta"]
    assert len(beta) == 2                                  # repeated watchlist rows stay
    assert beta[0] == {"title": "Beta", "year": 1995, "rating": 8.0, "runtime": 200, "poster": "/p.jpg",
                       "overview": "o"}
    assert not [r for r in recs if r["title"] == "Nulled"]  # no vote, so never a candidate
    no_year = spark.createDataFrame([(1, "T", None, None, None, None, None)],
                                    "user_id bigint, movie_title string, release_year int, vote_average double, "
                                    "runtime_minutes int, poster_path string, overview string")
    rec = json.loads(picker.candidates_json(no_year).first().value)
    assert rec == {"title": "T", "year": "", "rating": None, "runtime": None, "poster": "", "overview": ""}


def test_roulette_counts_and_writes_all_candidates(spark, small_dir, tmp_path):
    out = str(tmp_path / "lines")
    drawn = rows(picker_jobs.watchlist_roulette(spark, small_dir, out_path=out))
    # User 10 may draw Alpha or one of two equal rows of Beta; user 20's latest export has no watchlist.
    assert len(drawn) == 1 and drawn[0] in [(10, "Alpha", 2001, 3), (10, "Beta", 1995, 3)]
    assert rows(picker_jobs.watchlist_roulette(spark, small_dir, out_path=out)) == drawn
    written = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert sorted((r["user_id"], r["title"], r["runtime"]) for r in written) == [(10, "Alpha", 143), (10, "Beta", 200), (10, "Beta", 200)]


def test_cache_append_is_idempotent(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/film_docs.parquet")
    path = str(tmp_path / "cache")
    stored, batch = docs.filter("source_id < 300"), docs.filter("source_id >= 100")
    first = metadata.cache_append(spark, path, batch, stored)
    again = metadata.cache_append(spark, path, batch, stored)
    assert (first, again) == (3, 0)
    # Only the new rows are written; both parts read as one table.
    assert metadata.read_cache(spark, path).count() == 3
    assert metadata.read_cache(spark, path, stored).count() == 6


def test_build_commits_whole_marts(spark, small_dir, tmp_path):
    out = str(tmp_path / "marts")
    first = dict(rows(build.build_marts(spark, small_dir, out)))
    stray = f"{out}/mart_movies/v-999999999999999-dead"
    spark.createDataFrame([], "x int").write.parquet(stray)       # an uncommitted half-write
    second = dict(rows(build.resume_build(spark, small_dir, out)))
    assert first == second and set(first) == set(build.MART_NAMES)
    loaded = mart_store.load_marts(spark, out)
    assert all(present for _, present in loaded.values())
    assert loaded["mart_movies"][0].count() == first["mart_movies"]


def test_validation_counts_rule_breaks(spark, small_dir, tmp_path):
    rep = {(r.file, r.rule): (r.n_rows, r.n_bad) for r in
           staging.validate_logs(spark, small_dir, str(tmp_path / "q")).collect()}
    assert rep[("watched.csv", "bad_date")] == (7, 1)
    assert rep[("watched.csv", "null_title")] == (7, 1)
    assert rep[("diary.csv", "bad_rewatch")] == (4, 1)
    q = spark.read.parquet(str(tmp_path / "q"))
    assert q.filter("rule = 'bad_date'").count() == 1


def test_kpi_by_user_year_equals_year_filtered_figures(spark, small_dir):
    from filmlake.operators import activity, kpis
    from filmlake.operators.staging import year_filter
    from filmlake.plans.context import FilmData
    got = {(r.user_id, r.year): r for r in dashboard.kpi_by_user_year(spark, small_dir).collect()}
    d = FilmData(spark, small_dir)
    for year in (2023, 2024):
        w = year_filter(d.stg_watched, "watch_date", year)
        lk = year_filter(d.stg_likes, "like_date", year)
        r = year_filter(d.stg_ratings, "rating_date", year)
        di = year_filter(d.stg_diary, "diary_date", year)
        brute = kpis.kpi_table(activity.viewed_films(w, d.catalog), lk, r, di, d.users).collect()
        for row in brute:
            if (row.user_id, year) in got:
                assert tuple(got[(row.user_id, year)])[2:] == tuple(row)[1:]
    assert (20, 2023) in got and (20, 2024) in got and (30, 2024) not in got


def test_panels_of_all_users_share_the_joined_films(spark, small_dir, tmp_path):
    panels = dashboard.dashboard_panels(FilmData(spark, small_dir), folder=str(tmp_path))
    for name in ("top_genres", "country_counts", "user_vs_community", "popularity_vs_rating", "decade_stats"):
        assert "Join" not in panels[name]._jdf.queryExecution().optimizedPlan().toString(), name
    for name in ("top_genres", "country_counts", "user_vs_community", "popularity_vs_rating", "release_year_counts"):
        alone = getattr(dashboard, name)(spark, small_dir)
        assert alone.count() > 0 and panels[name].select(*alone.columns).exceptAll(alone).count() == 0 == alone.exceptAll(panels[name].select(*alone.columns)).count()
