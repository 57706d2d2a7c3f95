"""Numbering the rows of a table in a given order without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.session import work_dir

# `monotonically_increasing_id` holds the partition above this many bits and the row in it below.
ROW_BITS = 33


def numbered(rows: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """`rows` with their place in `order`, counted from 1, in the column `name`.

    The rows are dealt to partitions by range and sorted there, so each
    partition follows the one before.  They are written to the shared work
    folder with their row number in the partition; a row's place is that number
    plus the sizes of the partitions before, of which there is one figure each.
    Rows that are equal in `order` get any order among themselves.
    """
    path = work_dir(rows.sparkSession, "numbered")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    stored = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    return stored.join(sizes, "_part").select(*rows.columns, place.alias(name))
