"""Mart tables: the film mart, the watchlist mart and rating comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.catalog import STG_CATALOG_COLUMNS
from filmlake.operators.keys import join_equal, join_nullsafe
from filmlake.schemas import FILM_KEY

HIGHER, LOWER, AVERAGE = "Higher than average", "Lower than average", "Average"


def film_rating_agg(ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean and best non-null rating per film (and per `by` keys); null title and
    null year each group like any other value."""
    keys = list(by or []) + FILM_KEY
    return ratings.groupBy(*keys).agg(F.avg("rating_value").alias("user_avg_rating"),
                                      F.max("rating_value").alias("user_max_rating"))


def mart_movies(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per catalog film with the mean and best rating over all users.

    Ratings are aggregated per film before the join, so the join's build side
    holds one row per rated film however many ratings exist.  Plain equality:
    a film without a year gets no ratings.
    """
    cols = [c for c in STG_CATALOG_COLUMNS if c != "genres"]
    return join_equal(catalog.select(*cols), film_rating_agg(ratings), FILM_KEY, "left") \
        .select(*cols, "user_avg_rating", "user_max_rating")


def mart_watchlist(watchlist: DataFrame, catalog: DataFrame) -> DataFrame:
    """Watchlist rows with the film's vote, runtime, popularity, overview and images
    (plain-equality left join; films already watched stay).

    A film on very many watchlists is split over several tasks."""
    cat = catalog.select(*FILM_KEY, "vote_average", "vote_count", "overview", "runtime_minutes",
                         "popularity", "poster_path", "backdrop_path")
    return join_nullsafe(watchlist.select("user_id", *FILM_KEY), cat, FILM_KEY, "left", nulls_match=False) \
        .select("user_id", *FILM_KEY, "vote_average", "vote_count", "overview", "runtime_minutes",
                "popularity", "poster_path", "backdrop_path")


def _compare(df: DataFrame) -> DataFrame:
    v, a = F.col("rating_value"), F.col("avg_rating")
    return df.select("user_id", *FILM_KEY, "rating_date", "rating_value", "avg_rating",
                     (v - a).alias("rating_diff"),
                     F.when(v > a, HIGHER).when(v < a, LOWER).otherwise(AVERAGE).alias("comparison"))


def mart_rating_stats(ratings: DataFrame) -> DataFrame:
    """Every rating row against the mean of all ratings.

    The mean is a scalar subquery: Spark computes it once with partial
    aggregates and hands the single value to every task.
    """
    mean = ratings.agg(F.avg("rating_value")).scalar()
    return _compare(ratings.withColumn("avg_rating", mean))


def rating_stats_by_user(ratings: DataFrame) -> DataFrame:
    """Every rating row against its own user's mean rating.

    The per-user mean is an aggregate joined back on user_id (not a window over
    each user's rows), so a very active user can be split over several tasks.
    """
    means = ratings.groupBy("user_id").agg(F.avg("rating_value").alias("avg_rating"))
    return _compare(join_nullsafe(ratings, means, ["user_id"], "left", nulls_match=False))


def rating_stats_year(stats: DataFrame, year: int | None) -> DataFrame:
    """Rating comparisons of one calendar year, still against the all-time mean."""
    if year is None:
        return stats
    lo, hi = F.lit(f"{year:04d}-01-01").cast("date"), F.lit(f"{year + 1:04d}-01-01").cast("date")
    return stats.filter((F.col("rating_date") >= lo) & (F.col("rating_date") < hi))
