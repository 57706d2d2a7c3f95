"""Weekly counts and wanted films kept current from a stream of log rows.

The log tables themselves are the stream: rows land as files, in any order and
at any time after their upload event.  Each micro-batch reduces its own rows and
writes the result to a folder of its own, `batch=<id>`; it never rewrites what
earlier batches stored.  A batch that is repeated after a failure replaces its
own folder with the same rows, so a restart from the checkpoint counts nothing
twice.

Results are kept per export.  Which of them count is decided on reading, from
the exports table: a newer export thereby replaces the user's earlier rows the
moment it is known, and rows that are dated before an earlier upload simply add
to their week.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from filmlake.functions.parsing import parse_date, parse_year, week_start
from filmlake.operators import enrich
from filmlake.operators.current import current_rows, latest_exports
from filmlake.operators.keys import join_nullsafe
from filmlake.schemas import FILM_KEY, LOG_TABLES, RATINGS_CSV, WATCHED_CSV, WATCHLIST_CSV, log_columns
from filmlake.sources.tables import table_path

WEEKLY = "user_id bigint, export_id bigint, week date, n bigint, batch bigint"
WANTED = "user_id bigint, export_id bigint, file string, movie_title string, release_year int, batch bigint"
NEW_FILMS = "movie_title string, release_year int, batch bigint"
WANTED_FILES = [WATCHED_CSV, RATINGS_CSV, WATCHLIST_CSV]


def log_stream(spark: SparkSession, landing: str, file: str, files_per_batch: int = 1000) -> DataFrame:
    """The rows of one log table as its Parquet files land under `landing`."""
    text = {c: T.StringType() for c in log_columns(file)} | {"user_id": T.LongType(), "export_id": T.LongType()}
    schema = T.StructType([T.StructField(name, kind) for name, kind in text.items()])
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(table_path(landing, LOG_TABLES[file])))


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a result; an empty one makes the folder readable before the first."""
    spark.createDataFrame([], schema).drop("batch").write.mode("ignore").parquet(f"{path}/batch=-1")
    return spark.read.schema(schema).parquet(path)


def _run(rows: DataFrame, root: str, on_batch: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Take in everything that has landed, then stop; the next start goes on from the checkpoint."""
    return (rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def count_weeks(spark: SparkSession, landing: str, root: str, files_per_batch: int = 1000) -> StreamingQuery:
    """Add newly landed watch rows to the counts stored under `root`."""
    def on_batch(rows: DataFrame, batch_id: int) -> None:
        dated = rows.select("user_id", "export_id", week_start(parse_date("entry_date")).alias("week")).filter("week is not null")
        _store(dated.groupBy("user_id", "export_id", "week").agg(F.count(F.lit(1)).alias("n")), f"{root}/weekly", batch_id)

    return _run(log_stream(spark, landing, WATCHED_CSV, files_per_batch), root, on_batch)


def weekly_activity(spark: SparkSession, root: str, exports: DataFrame) -> DataFrame:
    """`user_id`, `week` and `n` over all rows taken in so far that belong to a user's latest export."""
    counts = current_rows(_stored(spark, f"{root}/weekly", WEEKLY), latest_exports(exports), WATCHED_CSV)
    return counts.groupBy("user_id", "week").agg(F.sum("n").alias("n"))


def watch_for_films(spark: SparkSession, landing: str, root: str, cache: DataFrame, files_per_batch: int = 1000) -> StreamingQuery:
    """Note which films newly landed rows want that `cache` lacks.

    `<root>/new_films` is the feed for the lookup: each film appears in it once,
    in the batch that first brought it.  `<root>/wanted` remembers the exports
    that want it.
    """
    def on_batch(rows: DataFrame, batch_id: int) -> None:
        wanted = enrich.missing_films(rows.filter(F.col("movie_title").isNotNull()).distinct(), cache)
        _store(wanted, f"{root}/wanted", batch_id)
        fresh = spark.read.parquet(f"{root}/wanted/batch={batch_id}").select(*FILM_KEY).distinct()
        told = _stored(spark, f"{root}/new_films", NEW_FILMS).filter(F.col("batch") < batch_id)
        _store(join_nullsafe(fresh, told.select(*FILM_KEY), FILM_KEY, "left_anti"), f"{root}/new_films", batch_id)

    logs = None
    for file in WANTED_FILES:
        part = log_stream(spark, landing, file, files_per_batch).select(
            "user_id", "export_id", F.lit(file).alias("file"), F.col("film_name").alias("movie_title"),
            parse_year("film_year").alias("release_year"))
        logs = part if logs is None else logs.unionByName(part)
    return _run(logs, root, on_batch)


def new_films(spark: SparkSession, root: str, exports: DataFrame) -> DataFrame:
    """The films told so far that a user's latest export still wants."""
    latest, wanted = latest_exports(exports), _stored(spark, f"{root}/wanted", WANTED)
    still = None
    for file in WANTED_FILES:
        part = current_rows(wanted.filter(F.col("file") == file), latest, file).select(*FILM_KEY)
        still = part if still is None else still.unionByName(part)
    return join_nullsafe(_stored(spark, f"{root}/new_films", NEW_FILMS).select(*FILM_KEY), still.distinct(), FILM_KEY, "left_semi")
