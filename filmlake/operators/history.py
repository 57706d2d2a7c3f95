"""What a user's uploads tell over time: changes between exports, and what became of watchlist films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.parsing import parse_date
from filmlake.operators.keys import join_nullsafe
from filmlake.operators.staging import drop_null_title, film_key
from filmlake.schemas import EXPORT_FILES, FILM_KEY


def export_order(exports: DataFrame) -> DataFrame:
    """Exports with their number in the user's history, counted from 1, and the export before."""
    by_user = Window.partitionBy("user_id").orderBy("uploaded_at", "export_id")
    return exports.select("export_id", "user_id", "files", F.row_number().over(by_user).alias("number"),
                          F.lag("export_id").over(by_user).alias("previous_export_id"))


def film_histories(exports: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Per user, file and film page, the numbers of the exports that hold it.

    A film's history is as long as the user's number of exports at most, however
    often its rows are repeated.
    """
    rows = None
    for file, log in logs.items():
        held = exports.filter(F.array_contains("files", file)).select("export_id", "user_id", "number")
        part = log.join(held, ["export_id", "user_id"]).select("user_id", F.lit(file).alias("file"), "film_uri", "number")
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("user_id", "file", "film_uri").agg(F.collect_set("number").alias("numbers"))


def export_changes(exports: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Per export and file, the films added, removed and kept since the user's previous export.

    All snapshots of a user are compared in one grouped pass: a film that is in
    export n was kept if it is in n - 1 too, else added, and is removed in n + 1
    if that lacks it.
    """
    ordered = export_order(exports)

    def change(number, added: int, removed: int, kept: int):
        return F.struct(number.alias("number"), *[F.lit(v).alias(n) for v, n in ((added, "added"), (removed, "removed"), (kept, "kept"))])

    numbers = F.col("numbers")
    arrived = F.transform(numbers, lambda n: F.when(F.array_contains(numbers, n - 1), change(n, 0, 0, 1)).otherwise(change(n, 1, 0, 0)))
    gone = F.transform(F.filter(numbers, lambda n: ~F.array_contains(numbers, n + 1)), lambda n: change(n + 1, 0, 1, 0))
    changes = (film_histories(ordered, logs).select("user_id", "file", F.inline(F.concat(arrived, gone)))
               .groupBy("user_id", "file", "number")
               .agg(*[F.sum(c).alias(f"n_{c}") for c in ("added", "removed", "kept")]))
    # A removal after the latest export has no row here and drops.
    grid = ordered.withColumn("file", F.explode(F.array(*map(F.lit, EXPORT_FILES))))
    return grid.join(changes, ["user_id", "file", "number"], "left").select(
        "export_id", "file", "user_id", "previous_export_id",
        *[F.coalesce(f"n_{c}", F.lit(0)).cast("long").alias(f"n_{c}") for c in ("added", "removed", "kept")])


def watchlist_outcome(watchlist_log: DataFrame, watched: DataFrame) -> DataFrame:
    """Per user and month, the films put on the watchlist and how many were watched since.

    `watchlist_log` holds the rows of all exports, since a film may leave the list
    once it is watched.  A film counts in the month in which it was first listed;
    watches before that day do not count.
    """
    film = ["user_id", *FILM_KEY]
    listed = drop_null_title(watchlist_log.select("user_id", *film_key(), parse_date("entry_date").alias("added")))
    added = listed.groupBy(*film).agg(F.min("added").alias("added")).filter("added is not null")
    # One row per film and day keeps rewatches of one day out of the join.
    days = watched.filter("watch_date is not null").select(*film, "watch_date").distinct()
    seen = F.min(F.when(F.col("watch_date") >= F.col("added"), F.col("watch_date")))
    outcome = join_nullsafe(added, days, film, "left").groupBy(*film, "added").agg(seen.alias("seen"))
    return outcome.groupBy("user_id", F.trunc("added", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_added"), F.count("seen").alias("n_watched"),
        F.avg(F.date_diff("seen", "added")).alias("mean_days"))
