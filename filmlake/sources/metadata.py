"""The metadata cache: a stored table and a folder of rows added since, read as one.

Adding never rewrites or copies what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.enrich import rows_to_append
from filmlake.schemas import FILM_DOCS_SCHEMA
from filmlake.session import checkpoint_root
from filmlake.sources.tables import path_exists


def read_cache(spark: SparkSession, added: str, stored: DataFrame | None = None) -> DataFrame:
    """The rows in the folder `added`, which may not exist yet, next to those of `stored`."""
    parts = [] if stored is None else [stored.select(*FILM_DOCS_SCHEMA.fieldNames())]
    if path_exists(spark, added):
        parts.append(spark.read.schema(FILM_DOCS_SCHEMA).parquet(added))
    parts = parts or [spark.createDataFrame([], FILM_DOCS_SCHEMA)]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def cache_append(spark: SparkSession, added: str, batch: DataFrame, stored: DataFrame | None = None) -> int:
    """Add the rows of a fetch batch whose film key the cache lacks; returns the
    number of rows added.  Re-applying the same batch adds nothing.

    The rows to add are materialised before the write so the anti-join never
    sees its own output.
    """
    checkpoint_root(spark)
    cache = read_cache(spark, added, stored)
    new = rows_to_append(cache, batch.select(*FILM_DOCS_SCHEMA.fieldNames())).withColumn(
        "film_year", F.col("film_year").cast("int"))
    new = new.checkpoint(eager=True)
    n = new.count()
    if n:
        new.write.mode("append").parquet(added)
    return n
