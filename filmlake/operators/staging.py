"""Staging: typed log rows keyed by (movie_title, release_year).

Titles are kept exactly as exported (no trimming, `NA` stays text); years and
dates are parsed leniently so a malformed value turns into null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import parse_date, parse_number, parse_year


def film_key() -> list:
    return [F.col("film_name").alias("movie_title"),
            parse_year("film_year").alias("release_year")]


def stg_watched(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", parse_date("entry_date").alias("watch_date"),
                       *film_key(), F.col("film_uri").alias("item_uri"))


def stg_ratings(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", parse_date("entry_date").alias("rating_date"),
                       *film_key(), parse_number("rating").alias("rating_value"),
                       F.col("film_uri").alias("item_uri"))


def stg_diary(rows: DataFrame) -> DataFrame:
    """Diary rows: the log date (not the watched date) and a nullable rewatch flag."""
    return rows.select("user_id", parse_date("entry_date").alias("diary_date"),
                       *film_key(), parse_number("rating").alias("rating_value"),
                       (F.col("rewatch") == "Yes").alias("is_rewatch"))


def stg_likes(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", parse_date("entry_date").alias("like_date"),
                       *film_key(), F.col("film_uri").alias("item_uri"))


def stg_watchlist(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", *film_key())


def drop_null_title(df: DataFrame) -> DataFrame:
    """Rows that carry a film title; empty or `NA` titles are titles too."""
    return df.filter(F.col("movie_title").isNotNull())


def year_filter(df: DataFrame, date_col: str, year: int | None) -> DataFrame:
    """Rows whose date falls in one calendar year, or all rows when `year` is None.

    A half-open date range rather than `year(d) = y`, so that on stored tables
    the predicate can reach the Parquet reader.
    """
    if year is None:
        return df
    lo, hi = F.lit(f"{year:04d}-01-01").cast("date"), F.lit(f"{year + 1:04d}-01-01").cast("date")
    return df.filter((F.col(date_col) >= lo) & (F.col(date_col) < hi))
