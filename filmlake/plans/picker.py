"""Watchlist roulette jobs: bridges for the filters, filters, picks and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators import picker, taste
from filmlake.plans.context import FilmData
from filmlake.session import work_dir

# Filter values of the documented example requests.
EXAMPLE_GENRES = ["Drama", "Comedy"]
EXAMPLE_DECADES = ["1990s", "2000s"]
EXAMPLE_MAX_RUNTIME = 120
EXAMPLE_ACTOR_PATTERN = "ÉMILE|zdeněk"


def watchlist_genres(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return picker.watchlist_bridge(d.stg_watchlist, d.mart_movie_genres, ["genre_name"])


def watchlist_directors(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return picker.watchlist_bridge(d.stg_watchlist, d.mart_movie_crew, ["name"])


def watchlist_cast(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return picker.watchlist_bridge(d.stg_watchlist, d.mart_movie_cast, ["name", "cast_order"])


def runtime_bounds(spark: SparkSession, root: str) -> DataFrame:
    return picker.runtime_bounds(FilmData(spark, root).mart_watchlist)


def most_credited_director(crew: DataFrame) -> str | None:
    """The director with most crew rows in the catalog (ties: smallest name).

    A single value, chosen like a user picking from the director list.
    """
    row = (crew.filter(F.col("name").isNotNull()).groupBy("name").count()
           .orderBy(F.col("count").desc(), F.col("name").asc()).select("name").first())
    return None if row is None else row[0]


def pick_by_genre(spark: SparkSession, root: str, genres: list[str] | None = None) -> DataFrame:
    d = FilmData(spark, root)
    return picker.pick_by_genre(d.mart_watchlist, d.mart_movie_genres,
                                EXAMPLE_GENRES if genres is None else genres)


def pick_by_decade(spark: SparkSession, root: str, decades: list[str] | None = None) -> DataFrame:
    return picker.pick_by_decade(FilmData(spark, root).mart_watchlist,
                                 EXAMPLE_DECADES if decades is None else decades)


def pick_by_runtime(spark: SparkSession, root: str, max_runtime: int = EXAMPLE_MAX_RUNTIME) -> DataFrame:
    return picker.pick_by_runtime(FilmData(spark, root).mart_watchlist, max_runtime)


def pick_by_min_vote(spark: SparkSession, root: str, min_vote: float = 0.0) -> DataFrame:
    return picker.pick_by_min_vote(FilmData(spark, root).mart_watchlist, min_vote)


def pick_by_director(spark: SparkSession, root: str, director: str | None = None) -> DataFrame:
    d = FilmData(spark, root)
    name = director if director is not None else most_credited_director(d.mart_movie_crew)
    if name is None:
        return d.mart_watchlist.limit(0)
    return picker.pick_by_director(d.mart_watchlist, d.mart_movie_crew, name)


def pick_by_actor(spark: SparkSession, root: str, pattern: str = EXAMPLE_ACTOR_PATTERN) -> DataFrame:
    d = FilmData(spark, root)
    return picker.pick_by_actor(d.mart_watchlist, d.mart_movie_cast, pattern)


def pick_candidates(spark: SparkSession, root: str, genres=("Drama",), decades=None,
                    max_runtime: int | None = 150, min_vote: float = 6.0,
                    director: str | None = None, actor: str | None = None) -> DataFrame:
    """Candidates under all filters; by default the example request
    (genre Drama, vote at least 6.0, runtime at most 150)."""
    return FilmData(spark, root).pick_candidates(
        genres=list(genres) if genres else None, decades=decades, max_runtime=max_runtime,
        min_vote=min_vote, director=director, actor=actor)


def _default_candidates(d: FilmData) -> DataFrame:
    return d.pick_candidates()


def shuffled_candidates(spark: SparkSession, root: str, seed: str = picker.DEFAULT_SEED) -> DataFrame:
    return picker.shuffled_candidates(_default_candidates(FilmData(spark, root)), seed)


def random_pick_by_user(spark: SparkSession, root: str, seed: str = picker.DEFAULT_SEED) -> DataFrame:
    return picker.random_pick(_default_candidates(FilmData(spark, root)), seed) \
        .select("user_id", "movie_title", "release_year")


def candidates_json(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """JSON records of every user's default candidates; also written as JSON
    lines (one object per line, with its user) to `out_path`, by default a new
    folder under the checkpoint root."""
    records = picker.candidates_json(_default_candidates(FilmData(spark, root)))
    write_candidate_lines(records, out_path or work_dir(spark, "candidates"))
    return records


def write_candidate_lines(records: DataFrame, path: str) -> None:
    """One JSON object per line: the record's fields plus `user_id`."""
    line = F.concat(F.lit('{"user_id":'), F.col("user_id").cast("string"), F.lit(","),
                    F.expr("substring(value, 2)"))
    records.select(line.alias("value")).write.mode("overwrite").text(path)


def watchlist_roulette(spark: SparkSession, root: str, seed: str = picker.DEFAULT_SEED,
                       out_path: str | None = None) -> DataFrame:
    """Per user with candidates: the drawn film and the number of candidates;
    the candidate records are written as JSON lines."""
    cands = _default_candidates(FilmData(spark, root))
    write_candidate_lines(picker.candidates_json(cands), out_path or work_dir(spark, "roulette"))
    return picker.random_pick(cands, seed)


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    wg = picker.watchlist_bridge(d.stg_watchlist, d.mart_movie_genres, ["genre_name"])
    wd = picker.watchlist_bridge(d.stg_watchlist, d.mart_movie_crew, ["name"])
    return picker.facet_values(d.stg_watched, wg, d.mart_watchlist, wd)


def rank_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Each user's unseen watchlist films by the rating the user would probably give, learned from all users."""
    d = FilmData(spark, root)
    return taste.rank_watchlist(d.stg_watchlist, d.stg_watched, d.stg_ratings)
