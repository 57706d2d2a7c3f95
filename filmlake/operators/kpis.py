"""Dashboard key figures: counts, mean rating, rewatch rate, niche score, time spent.

Every log is aggregated once per group (`by` keys; no keys means all users
together) into a few sums, and the figures are expressions over these sums.
Per-user figures are left-joined from the list of users, so a user without rows
still gets a row with the documented empty value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
MINUTES_PER_HOUR = 60


def _agg(df: DataFrame, by: list[str], *aggs) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _count(name: str) -> Column:
    return F.coalesce(name, F.lit(0)).cast("bigint")


# The sums that the figures need from each log.

def _watch_sums() -> list[Column]:
    """Over rows per watched film with its number of watches `n` and catalog facts, null for a film not in the catalog."""
    known = F.col("in_catalog")
    with_popularity = F.when(F.col("popularity").isNotNull(), F.col("n"))
    return [F.sum("n").alias("n_watched"), F.sum(F.when(known, F.col("n"))).alias("_in_catalog"),
            F.try_divide(F.sum(F.col("popularity") * F.col("n")), F.sum(with_popularity)).alias("_popularity"),
            F.sum(F.col("runtime_minutes") * F.col("n")).alias("_minutes")]


def _rating_sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("_rated"), F.avg("rating_value").alias("_mean")]


def _diary_sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("_entries"), F.count_if(F.col("is_rewatch")).alias("_rewatches")]


def _number_of_rows(name: str) -> list[Column]:
    return [F.count(F.lit(1)).alias(name)]


# The figures over these sums; a sum is null where a user has no rows.

def _counts() -> list[Column]:
    return [_count("n_watched").alias("n_watched"), _count("n_likes").alias("n_likes")]


def _mean_rating() -> list[Column]:
    """0.0 without rating rows, null when every rating is null."""
    return [F.when(_count("_rated") == 0, F.lit(0.0)).otherwise(F.col("_mean")).alias("mean_rating")]


def _rewatch_rate() -> list[Column]:
    """Percentage of diary rows flagged as rewatch; a null flag counts as none; 0.0 without diary rows."""
    entries = _count("_entries")
    return [F.when(entries == 0, F.lit(0.0)).otherwise(100.0 * F.col("_rewatches") / entries).alias("rewatch_rate")]


def _niche_score() -> list[Column]:
    """0-100 score that grows as the watched films' mean popularity falls: 0 without
    watched catalog films, 100 when the mean popularity p is unknown or <= 0, else
    100 * (1 - min(1, log10(p + 1) / 2))."""
    p = F.col("_popularity")
    return [F.when(_count("_in_catalog") == 0, F.lit(0.0)).when(p.isNull() | (p <= 0), F.lit(100.0))
            .otherwise(100.0 * (1 - F.least(F.lit(1.0), F.log10(p + 1) / 2))).alias("niche_score")]


def _runtime() -> list[Column]:
    """Total minutes watched, shown in days ('j') above one day, else hours ('h')."""
    total = _count("_minutes")
    days = total > MINUTES_PER_DAY
    amount = F.round(F.when(days, total / MINUTES_PER_DAY).otherwise(total / MINUTES_PER_HOUR), 1)
    return [total.alias("total_minutes"), amount.alias("amount"), F.when(days, "j").otherwise("h").alias("unit")]


def _figures(sums: list[DataFrame], users: DataFrame | None, by: list[str], *figures: Column) -> DataFrame:
    joined = reduce(lambda a, b: a.join(b, by, "left"), sums, users.select(*by)) if by else single_row(sums)
    return joined.select(*by, *figures)


def _in_catalog(facts: DataFrame) -> DataFrame:
    return facts.withColumn("in_catalog", F.lit(True))


def kpi_counts(watched: DataFrame, likes: DataFrame, users: DataFrame | None = None, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    by = list(by)
    sums = [_agg(watched, by, *_number_of_rows("n_watched")), _agg(likes, by, *_number_of_rows("n_likes"))]
    return _figures(sums, users, by, *_counts())


def kpi_mean_rating(ratings: DataFrame, users: DataFrame | None = None, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    return _figures([_agg(ratings, list(by), *_rating_sums())], users, list(by), *_mean_rating())


def kpi_rewatch_rate(diary: DataFrame, users: DataFrame | None = None, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    return _figures([_agg(diary, list(by), *_diary_sums())], users, list(by), *_rewatch_rate())


def kpi_niche_score(facts: DataFrame, users: DataFrame | None = None, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """`facts` holds one row per watched catalog film with its watch count `n`."""
    return _figures([_agg(_in_catalog(facts), list(by), *_watch_sums())], users, list(by), *_niche_score())


def kpi_runtime(facts: DataFrame, users: DataFrame | None = None, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    return _figures([_agg(_in_catalog(facts), list(by), *_watch_sums())], users, list(by), *_runtime())


def kpi_table(viewed: DataFrame, likes: DataFrame, ratings: DataFrame, diary: DataFrame,
              users: DataFrame | None = None, by: tuple[str, ...] | list[str] = ("user_id",)) -> DataFrame:
    """All six key figures in one row per group (one row when `by` is empty).

    `viewed` holds one row per group and watched film, also those that the
    catalog lacks (`activity.viewed_films`): counts, niche score and time spent
    come from one pass over it.
    """
    by = list(by)
    sums = [_agg(viewed, by, *_watch_sums()), _agg(likes, by, *_number_of_rows("n_likes")),
            _agg(ratings, by, *_rating_sums()), _agg(diary, by, *_diary_sums())]
    return _figures(sums, users, by, *_counts(), *_mean_rating(), *_rewatch_rate(), *_niche_score(), *_runtime())


def single_row(parts: list[DataFrame]) -> DataFrame:
    """Columns of several one-row aggregates side by side in one row.

    Each aggregate becomes a scalar subquery, evaluated once, so no join without
    keys is planned.
    """
    spark = parts[0].sparkSession
    cols = [p.select(F.struct(*p.columns)).scalar().alias(f"_p{i}") for i, p in enumerate(parts)]
    return spark.range(1).select(*cols).select(*[f"_p{i}.*" for i in range(len(parts))])
