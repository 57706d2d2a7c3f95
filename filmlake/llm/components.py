"""Connected components of a link table, computed by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it is connected with, from links (`a`, `b`).

    Each round every node moves to its smallest neighbour and the links are
    redrawn between the places reached, which at least halves the nodes of a
    component.  The moves are written to the shared work folder and followed
    from the last round back.  Nodes without links are not in the result.
    """
    spark = links.sparkSession
    root = work_dir(spark, "components")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both.write.parquet(f"{root}/links-0")
    moves = []
    while True:
        n = len(moves)
        edges = spark.read.parquet(f"{root}/links-{n}")
        if edges.isEmpty():
            break
        edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).write.parquet(f"{root}/moves-{n}")
        moves.append(spark.read.parquet(f"{root}/moves-{n}"))
        a, b = moves[-1], moves[-1].select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        (edges.join(a, "a").join(b, "b").filter(F.col("to") != F.col("to_b"))
         .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct().write.parquet(f"{root}/links-{n + 1}"))
    if not moves:
        return both.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = moves[-1]
    for earlier in reversed(moves[:-1]):
        onward = result.select(F.col("a").alias("to"), F.col("to").alias("end"))
        result = earlier.join(onward, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    return result.select(F.col("a").alias("node"), F.col("to").alias("component"))
