"""Current rows: only the rows of each user's latest export count.

A later export is a full snapshot of the user's logs, so the latest export
replaces every earlier one.  Selecting the latest export is an aggregate over
the exports table (one row per upload, small next to the logs); the logs are
then filtered by a semi-join on `export_id`, which Spark broadcasts when the
set of latest exports is small and shuffles (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.schemas import EXPORT_FILES


def latest_exports(exports: DataFrame) -> DataFrame:
    """One row per user: the export with the greatest upload time (ties: greater
    export_id) and the files it holds.  Independent of the order of arrival."""
    order = F.struct("uploaded_at", "export_id")
    return (exports.groupBy("user_id")
            .agg(F.max_by(F.struct("export_id", "files"), order).alias("latest"))
            .select("user_id", F.col("latest.export_id").alias("export_id"),
                    F.col("latest.files").alias("files")))


def current_rows(log: DataFrame, latest: DataFrame, file: str) -> DataFrame:
    """Rows of `log` that belong to their user's latest export, when that export
    holds `file`; repeated rows are kept."""
    keep = latest.filter(F.array_contains("files", file)).select("user_id", "export_id")
    return log.join(keep, ["user_id", "export_id"], "left_semi")


def current_log_counts(exports: DataFrame, current_logs: dict[str, DataFrame]) -> DataFrame:
    """Per user in `exports` and per export file: the latest export and the number
    of rows in that file's current log (0 allowed)."""
    latest = latest_exports(exports)
    files = F.array(*[F.lit(f) for f in EXPORT_FILES])
    grid = latest.select("user_id", F.col("export_id").alias("latest_export_id"),
                         "files", F.explode(files).alias("file"))
    counts = None
    for file, log in current_logs.items():
        c = log.groupBy("user_id").count().withColumn("file", F.lit(file))
        counts = c if counts is None else counts.unionByName(c)
    return (grid.join(counts, ["user_id", "file"], "left")
            .select("user_id", "file", "latest_export_id",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("n_rows")))
