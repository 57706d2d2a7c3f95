"""Streaks, rewatches, tastes and rankings on small made-up logs, with results worked out by hand."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from filmlake.operators import activity, marts, rankings
from filmlake.plans import staging
from filmlake.sources import marts as mart_store

WATCHED = "user_id bigint, watch_date date, movie_title string, release_year int"
RATINGS = "user_id bigint, rating_date date, movie_title string, release_year int, rating_value double"


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_longest_streak_goes_over_year_ends_and_prefers_the_earliest(spark):
    dates = {1: ["2023-12-30", "2023-12-31", "2024-01-01", "2024-01-01", "2024-03-05", "2024-03-06", "2024-03-07"],
             2: ["2024-02-29"], 3: [None]}
    watched = spark.createDataFrame([(u, d and day(d), None, None) for u, ds in dates.items() for d in ds], WATCHED)
    assert sorted(rows(activity.watch_streaks(watched))) == [
        (1, 3, day("2023-12-30"), day("2024-01-01")), (2, 1, day("2024-02-29"), day("2024-02-29"))]
    assert rows(activity.watch_streaks(watched.limit(0))) == []


def test_rewatches_need_two_dates(spark):
    a, b = day("2024-01-01"), day("2024-05-01")
    watched = spark.createDataFrame([
        (1, a, "Alpha", None), (1, b, "Alpha", None), (1, b, "Alpha", None), (1, a, "alpha", None),
        (1, a, "Beta", 1999), (1, a, "Beta", 1999), (1, b, "Beta", 2000), (1, None, "Beta", 1999),
        (1, a, None, 1999), (1, b, None, 1999)], WATCHED)
    assert rows(activity.rewatch_films(watched)) == [(1, "Alpha", None, 2, a, b)]


def test_people_are_ranked_by_mean_rating_in_each_role(spark):
    d = day("2024-01-01")
    watched = spark.createDataFrame([(1, d, "A", 2000), (1, d, "A", 2000), (1, d, "B", None), (1, d, "C", 2001)], WATCHED)
    ratings = spark.createDataFrame([(1, d, "A", 2000, 4.0), (1, d, "A", 2000, 2.0), (1, d, "B", None, 5.0),
                                     (1, d, "Unseen", 2000, 5.0)], RATINGS)
    people = "movie_title string, release_year int, name string"
    crew = spark.createDataFrame([("A", 2000, "Dee"), ("B", None, "Eve"), ("C", 2001, "Dee"), ("C", 2001, "Unrated"),
                                  ("Unseen", 2000, "Other"), ("A", 2000, None)], people)
    cast = spark.createDataFrame([("A", 2000, "Dee"), ("B", None, "Dee"), ("A", 2000, "Fay")], people)
    assert sorted(rows(rankings.people_by_rating(crew, cast, watched, ratings))) == [
        (1, "cast", 1, "Dee", 3, 11 / 3), (1, "cast", 2, "Fay", 2, 3.0),
        (1, "director", 1, "Eve", 1, 5.0), (1, "director", 2, "Dee", 3, 3.0)]
    short = rankings.people_by_rating(crew, cast, watched, ratings, directors=1, actors=2)
    assert {r["role"]: n for r, n in ((r, r["count"]) for r in short.groupBy("role").count().collect())} == {
        "director": 1, "cast": 2}


def test_ratings_furthest_from_the_own_mean(spark):
    d = day("2024-01-01")
    ratings = spark.createDataFrame([(1, d, "A", 2000, 5.0), (1, d, "B", 2000, 3.0), (1, d, "C", 2000, 1.0),
                                     (1, d, "D", None, 3.0), (1, d, "E", 2000, None), (2, d, "A", 2000, 4.0)], RATINGS)
    stats = marts.rating_stats_by_user(ratings)
    assert rows(rankings.top_vs_mean(stats, above=True)) == [(1, 1, "A", 2000, 5.0, 2.0)]
    assert rows(rankings.top_vs_mean(stats, above=False)) == [(1, 1, "C", 2000, 1.0, -2.0)]


@pytest.fixture
def small_partitions(spark):
    """Shuffled joins with low limits for splitting a partition."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_very_active_user_is_split_over_tasks(spark, small_partitions):
    n = 60_000
    ratings = spark.range(0, n, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.lit(1)).otherwise(F.col("id")).alias("user_id"), F.lit(day("2024-01-01")).alias("rating_date"),
        F.sha2(F.col("id").cast("string"), 256).alias("movie_title"), F.lit(2000).alias("release_year"),
        F.lit(3.0).alias("rating_value"))
    stats = marts.rating_stats_by_user(ratings)
    assert len(stats.collect()) == n
    assert "skew=true" in stats._jdf.queryExecution().executedPlan().toString()


def test_current_logs_stay_the_same_on_a_replay(spark, data_dir, tmp_path):
    out, root = str(tmp_path), f"{data_dir}/sf0.001"
    first = staging.store_current_logs(spark, root, out)["watched.csv"]
    again = staging.store_current_logs(spark, root, out)["watched.csv"]
    assert first.count() == again.count() > 0
    assert first.exceptAll(again).isEmpty()
    counts = staging.current_logs(spark, root, out).filter("file = 'watched.csv'").agg(F.sum("n_rows")).first()[0]
    assert counts == mart_store.read_mart(spark, out, "watch_log").count()


def test_gems_leave_out_watched_films_before_the_choice(spark):
    gems = spark.createDataFrame([(1, "A", 2000, 9.0), (1, "B", 2000, 8.0), (1, "B", 2001, 8.0), (1, "C", 2000, 7.4), (2, "A", 2000, 9.0)],
                                 "user_id bigint, movie_title string, release_year int, vote_average double")
    watched = spark.createDataFrame([(1, None, "A", 2000), (1, None, "A", 2000), (1, None, "B", None)], WATCHED)
    assert sorted(rows(rankings.watchlist_gems(gems, k=1, watched=watched))) == [(1, 1, "B", 2000, 8.0), (2, 1, "A", 2000, 9.0)]


def test_all_users_are_ranked_as_one_profile(spark):
    d = day("2024-01-01")
    ratings = spark.createDataFrame([(1, d, "A", 2000, 5.0), (2, d, "A", 2000, 5.0), (2, d, "B", None, 2.0), (3, d, "A", 2000, 4.0)], RATINGS)
    films = rankings.as_one_profile(ratings).select("user_id", "movie_title", "release_year").distinct()
    people = spark.createDataFrame([("A", 2000, "Dee"), ("B", None, "Dee"), ("B", None, "Eve")], "movie_title string, release_year int, name string")
    gems = spark.createDataFrame([(u, "G", 2000, 8.0) for u in (1, 2, 2)], "user_id bigint, movie_title string, release_year int, vote_average double")
    got = rankings.one_profile_rankings(people, people.limit(0), films, rankings.as_one_profile(ratings), marts.mart_rating_stats(ratings), gems)
    assert sorted(rows(got), key=repr) == sorted([
        ("directors", 1, "Dee", None, None, 4, 4.0), ("directors", 2, "Eve", None, None, 1, 2.0),
        ("above_mean", 1, None, "A", 2000, None, 1.0), ("below_mean", 1, None, "B", None, None, -2.0), ("gems", 1, None, "G", 2000, None, 8.0)], key=repr)


def test_unseen_films_are_listed_once_and_never_shuffled(spark):
    people = spark.createDataFrame([(1, "director", 1, "Ann"), (1, "director", 2, "Bob"), (1, "cast", 1, "Cy"), (2, "director", 1, "Bob")],
                                   "user_id long, role string, rank int, name string")
    crew = spark.createDataFrame([("Both", 2000, "Bob"), ("Both", 2000, "Ann"), ("Both", 2000, "Ann"), ("Undated", None, "Ann"), ("Seen", None, "Bob"),
                                  ("Seen", 1999, "Bob"), ("Other", 2001, "Cy"), ("Nameless", 2001, None)], "movie_title string, release_year int, name string")
    films = crew.select("movie_title", "release_year").distinct().withColumn("vote_average", F.col("release_year") / 1000)
    log = "user_id long, movie_title string, release_year int"
    watched = spark.createDataFrame([(1, "Seen", None), (1, "Seen", None), (2, "Both", 2000), (2, None, 2000)], log)
    watchlist = spark.createDataFrame([(1, "Undated", None), (1, "Undated", None), (2, "Undated", None), (1, "Seen", None)], log)
    got = rankings.unseen_by_directors(people, crew, watched, watchlist, films)
    assert sorted(rows(got), key=repr) == [
        (1, "Both", 2000, "Ann", 1, 2.0, False), (1, "Seen", 1999, "Bob", 2, 1.999, False), (1, "Undated", None, "Ann", 1, None, True),
        (2, "Seen", 1999, "Bob", 1, 1.999, False), (2, "Seen", None, "Bob", 1, None, False)]
    # Users' directors meet the directors' films in the last join, and nothing is exchanged after it.
    steps = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line or "Aggregate" in line]
    assert re.search(r"\(name#\d+ = name#\d+\)", steps[0]) and "user_id" not in steps[0]


def test_credits_are_unfolded_where_a_users_films_are_together(spark):
    cast = spark.createDataFrame([("A", None, "Ann"), ("A", None, "Ann"), ("A", None, None), ("B", 2000, "Ann"), ("B", 2000, "Bob")],
                                 "movie_title string, release_year int, name string")
    films = spark.createDataFrame([(1, "A", None), (1, "B", 2000), (2, "B", 2000), (3, "C", 1)], "user_id long, movie_title string, release_year int")
    ratings = spark.createDataFrame([(1, None, "A", None, 4.0), (1, None, "A", None, 2.0), (2, None, "B", 2000, None)], RATINGS)
    top = {one: rankings.top_people(cast, films, ratings, 1, one_profile=one) for one in (False, True)}
    assert all(sorted(rows(t)) == [(1, 1, "Ann", 5, 3.0), (2, 1, "Ann", 1, None)] for t in top.values())
    plan = top[False]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("RepartitionByExpression [user_id")
    assert "RepartitionByExpression" not in top[True]._jdf.queryExecution().optimizedPlan().toString()
