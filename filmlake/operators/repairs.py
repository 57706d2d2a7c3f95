"""One title and one year for every film page, chosen from what the log rows say about it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import parse_year
from filmlake.schemas import FILM_KEY


def spellings(logs: list[DataFrame]) -> DataFrame:
    """Per film page, each name and year found on its rows and the number of rows `n`.

    Rows are counted before the shuffle, so a film that fills a tenth of the logs
    arrives as a few counts.
    """
    rows = reduce(DataFrame.unionByName, [log.select("film_uri", "film_name", parse_year("film_year").alias("release_year")) for log in logs])
    return rows.filter("film_uri is not null").groupBy("film_uri", "film_name", "release_year").agg(F.count(F.lit(1)).alias("n"))


def chosen_keys(found: DataFrame) -> DataFrame:
    """`film_uri` with its `movie_title` and `release_year`.

    A pair with a title is preferred to one without, then one with a year, then
    the most frequent; ties go to the smallest title and year.  Blanks around a
    title do not count, and an empty title is none.
    """
    title = F.nullif(F.trim("film_name"), F.lit(""))
    pairs = found.groupBy("film_uri", title.alias("movie_title"), "release_year").agg(F.sum("n").alias("n"))
    best = F.min(F.struct(F.isnull("movie_title").alias("untitled"), F.isnull("release_year").alias("undated"), (-F.col("n")).alias("rows"), *FILM_KEY))
    return pairs.groupBy("film_uri").agg(best.alias("best")).select("film_uri", *[F.col(f"best.{c}").alias(c) for c in FILM_KEY])


def repair_report(found: DataFrame, keys: DataFrame) -> DataFrame:
    """Per film page its key, its rows and how many of them say something else."""
    same = F.col("film_name").eqNullSafe(F.col("movie_title")) & F.col("found_year").eqNullSafe(F.col("release_year"))
    return (found.withColumnRenamed("release_year", "found_year").join(keys, "film_uri").groupBy("film_uri", *FILM_KEY)
            .agg(F.sum("n").alias("n_rows"), F.sum(F.when(same, 0).otherwise(F.col("n"))).alias("n_repaired")))


def with_film_keys(log: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of a log under the chosen name and year; rows without a film page stay as they are.

    The keys are looked up in hash tables, since sorting the log with all its texts takes much memory.
    """
    chosen = keys.select("film_uri", F.struct(*FILM_KEY).alias("chosen_key")).hint("shuffle_hash")
    known = F.col("chosen_key").isNotNull()
    values = {"film_name": F.when(known, F.col("chosen_key.movie_title")).otherwise(F.col("film_name")),
              "film_year": F.when(known, F.col("chosen_key.release_year").cast("string")).otherwise(F.col("film_year"))}
    return log.join(chosen, "film_uri", "left").withColumns(values).select(*log.columns)
