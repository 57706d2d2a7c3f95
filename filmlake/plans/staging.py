"""Jobs over current log rows: staging tables, parsing reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.parsing import is_bad_date, parse_date, parse_number, parse_year
from filmlake.operators import current, history, repairs, staging
from filmlake.plans.context import FilmData
from filmlake.schemas import EXPORT_FILES, LOG_TABLES
from filmlake.session import work_dir
from filmlake.sources import marts as table_store
from filmlake.sources.tables import table_path


def store_current_logs(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """Replace the current log tables in `out_dir` and return them by export file.

    Each holds the rows of every user's latest export only, whatever the order in
    which exports arrived, so a rerun or a replay of older exports changes nothing.
    """
    d = FilmData(spark, root)
    table_store.write_marts(spark, {LOG_TABLES[f]: d.current(f) for f in EXPORT_FILES}, out_dir)
    return {f: table_store.read_mart(spark, out_dir, LOG_TABLES[f]) for f in EXPORT_FILES}


def current_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the current log tables; per user and export file, the latest export and its number of rows."""
    logs = store_current_logs(spark, root, out_dir or work_dir(spark, "current-logs"))
    return current.current_log_counts(FilmData(spark, root).exports, logs)


def export_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per export and file, the films added, removed and kept since the user's previous export."""
    d = FilmData(spark, root)
    return history.export_changes(d.exports, {f: d.table(LOG_TABLES[f]) for f in EXPORT_FILES})


def repair_film_keys(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the five logs in the new folder `target` with one title and year per film page.

    Returns per film page its key, its rows and how many of them changed.
    Repairing the stored logs again changes nothing.
    """
    d = FilmData(spark, root)
    target = target or work_dir(spark, "repaired-logs")
    work = work_dir(spark, "film-keys")
    logs = {name: d.table(name) for name in LOG_TABLES.values()}
    repairs.spellings(list(logs.values())).write.parquet(f"{work}/spellings")
    found = spark.read.parquet(f"{work}/spellings")
    repairs.chosen_keys(found).write.parquet(f"{work}/keys")
    keys = spark.read.parquet(f"{work}/keys")
    for name, log in logs.items():
        repairs.with_film_keys(log, keys).write.parquet(table_path(target, name))
    return repairs.repair_report(found, keys)


def stg_watched(spark: SparkSession, root: str) -> DataFrame:
    return FilmData(spark, root).stg_watched


def stg_ratings(spark: SparkSession, root: str) -> DataFrame:
    return FilmData(spark, root).stg_ratings


def stg_diary(spark: SparkSession, root: str) -> DataFrame:
    return FilmData(spark, root).stg_diary


def stg_likes(spark: SparkSession, root: str) -> DataFrame:
    return FilmData(spark, root).stg_likes


def stg_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return FilmData(spark, root).stg_watchlist


def drop_null_title(spark: SparkSession, root: str) -> DataFrame:
    return staging.drop_null_title(FilmData(spark, root).stg_watched)


def year_filter(spark: SparkSession, root: str, year: int | None = 2024) -> DataFrame:
    return staging.year_filter(FilmData(spark, root).stg_watched, "watch_date", year)


def parse_date_strict(spark: SparkSession, root: str) -> DataFrame:
    """Distinct log date texts with their parsed date and a quarantine flag."""
    raw = FilmData(spark, root).table("watch_log").select(F.col("entry_date").alias("raw")).distinct()
    return raw.select("raw", parse_date("raw").alias("parsed_date"), is_bad_date("raw").alias("is_bad"))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    raw = FilmData(spark, root).table("rating_log").select(F.col("rating").alias("raw")).distinct()
    return raw.select("raw", parse_number("raw").alias("value"))


def parse_year_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct release-year texts of the watched, rated and watchlisted logs."""
    d = FilmData(spark, root)
    raw = None
    for t in ("watch_log", "rating_log", "watchlist_log"):
        part = d.table(t).select(F.col("film_year").alias("raw"))
        raw = part if raw is None else raw.unionByName(part)
    return raw.distinct().select("raw", parse_year("raw").alias("release_year"))


# Validation rules, each a predicate over the raw log columns, and the files
# each applies to.
RULE_FILES = {
    "bad_date": EXPORT_FILES, "bad_year": EXPORT_FILES, "null_title": EXPORT_FILES,
    "bad_rating": ["ratings.csv", "diary.csv"], "bad_rewatch": ["diary.csv"],
}


def _rules() -> dict:
    v = parse_number("rating")
    return {
        "bad_date": is_bad_date("entry_date"),
        "bad_year": (F.col("film_year").isNotNull() & (F.col("film_year") != "")
                     & parse_year("film_year").isNull()),
        "null_title": F.col("film_name").isNull(),
        "bad_rating": (F.col("rating").isNotNull() & (F.col("rating") != "")
                       & (v.isNull() | (v < 0.5) | (v > 5))),
        "bad_rewatch": F.col("rewatch").isNotNull() & ~F.col("rewatch").isin("Yes", ""),
    }


def flag_rule_breaks(current: dict[str, DataFrame]) -> DataFrame:
    """Current rows of every file in one table, with one boolean per rule
    (false where the rule does not apply to the file)."""
    out = None
    for file, rows in current.items():
        cols = set(rows.columns)
        base = rows.select(
            F.lit(file).alias("file"), "user_id", "export_id", "entry_date", "film_name", "film_year", "film_uri",
            (F.col("rating") if "rating" in cols else F.lit(None).cast("string")).alias("rating"),
            (F.col("rewatch") if "rewatch" in cols else F.lit(None).cast("string")).alias("rewatch"))
        out = base if out is None else out.unionByName(base)
    flags = [F.coalesce(pred & F.col("file").isin(RULE_FILES[r]), F.lit(False)).alias(f"_rule_{r}")
             for r, pred in _rules().items()]
    return out.select("*", *flags)


def validation_report(flagged: DataFrame) -> DataFrame:
    """Per file and applicable rule: current rows and rows breaking the rule
    (one grouped aggregate over all files)."""
    names = list(RULE_FILES)
    counts = flagged.groupBy("file").agg(F.count(F.lit(1)).alias("n_rows"),
                                         *[F.count_if(F.col(f"_rule_{r}")).alias(r) for r in names])
    grid = F.inline(F.array(*[F.struct(F.lit(f).alias("file"), F.lit(r).alias("rule"))
                              for r in names for f in RULE_FILES[r]]))
    pairs = flagged.sparkSession.range(1).select(grid)
    value = F.coalesce(*[F.when(F.col("rule") == r, F.col(r)) for r in names])
    return (pairs.join(counts, "file", "left")
            .select("file", "rule", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce(value, F.lit(0)).cast("bigint").alias("n_bad")))


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Failing rows with their file and broken rule (one row per broken rule)."""
    broken = F.filter(F.array(*[F.when(F.col(f"_rule_{r}"), F.lit(r)) for r in RULE_FILES]),
                      lambda x: x.isNotNull())
    return (flagged.select("file", F.explode(broken).alias("rule"), "user_id", "export_id", "entry_date",
                           "film_name", "film_year", "rating", "rewatch", "film_uri"))


def validate_logs(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Rule-break counts per file; failing rows are written to a quarantine table
    (partitioned by file and rule) at `quarantine_path`, by default a new folder
    under the checkpoint root.  Bad values never fail the job; staging keeps
    every row with the bad value turned into null."""
    d = FilmData(spark, root)
    flagged = flag_rule_breaks({f: d.current(f) for f in EXPORT_FILES})
    target = quarantine_path or work_dir(spark, "quarantine")
    quarantine_rows(flagged).write.mode("overwrite").partitionBy("file", "rule").parquet(target)
    return validation_report(flagged)


def user_from_path(spark: SparkSession, root: str) -> DataFrame:
    from filmlake.sources.exports import profile_name
    return FilmData(spark, root).exports.select("export_id", "user_id",
                                                profile_name("export_path").alias("profile_name"))
