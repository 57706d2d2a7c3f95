"""What the text operators share: reading columns safely and native word splitting.

Every operator takes a ``documents`` DataFrame with at least ``doc_id`` and
``text``.  Other columns are dropped before any column is computed, so their
names cannot clash with an operator's own.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import filmlake

# White space that separates words: blank and the control characters tab to return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def texts(documents: DataFrame) -> DataFrame:
    """`doc_id` and `text` only, with a null text read as empty."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def indexes(n: Column) -> Column:
    """The array 0 .. n-1, empty for n <= 0."""
    return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so tasks can import it."""
    sc = spark.sparkContext
    if _shared.get("application") != sc.applicationId:
        root = Path(filmlake.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/filmlake", "zip", root.parent, root.name)
        sc.addPyFile(archive)
        _shared["application"] = sc.applicationId


_shared: dict[str, str] = {}


def map_batches(frame: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: str) -> DataFrame:
    """`mapInPandas` with this package at hand in the tasks."""
    share_package(frame.sparkSession)
    return frame.mapInPandas(function, schema)


# Lets Spark delete the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` to a new folder and read it from there.

    The shuffle files behind it are deleted at once instead of when the driver
    next collects garbage, so the steps of a long job do not add up on disk.
    """
    spark = frame.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


SCAN_BLOCK = 256


def running_sums(values: Column) -> Column:
    """Running totals of an int array.

    Appending to an array copies it, so the sums are taken in blocks and the
    blocks then joined: long arrays stay far from quadratic cost.
    """
    def scan(block: Column, start: Column) -> Column:
        return F.aggregate(
            block, F.struct(start.alias("at"), F.array().cast("array<int>").alias("sums")),
            lambda a, x: F.struct((a["at"] + x).alias("at"), F.array_append(a["sums"], a["at"] + x).alias("sums")))["sums"]

    def join(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x))
        return F.flatten(bind(scan(totals, F.lit(0)), lambda ends: F.transform(
            blocks, lambda b, i: scan(b, F.coalesce(F.get(ends, i - 1), F.lit(0))))))

    return bind(values, lambda v: bind(
        F.transform(indexes(F.ceil(F.size(v) / SCAN_BLOCK)), lambda i: F.slice(v, i * SCAN_BLOCK + 1, SCAN_BLOCK)), join))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs (start, end, value).

    Places count characters from 0, `end` exclusive.  The pattern must not
    match the empty string.
    """
    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        ends = bind(gaps, lambda g: running_sums(F.transform(found, lambda v, i: F.length(F.get(g, i)) + F.length(v))))
        return F.zip_with(ends, found, lambda end, v: F.struct(
            (end - F.length(v)).alias("start"), end.alias("end"), v.alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) > 0, place(found)).otherwise(none))
