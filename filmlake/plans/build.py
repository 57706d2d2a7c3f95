"""Batch build of the serving layer and the jobs that store and load marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators import catalog, marts
from filmlake.plans.context import FilmData
from filmlake.plans.staging import store_current_logs
from filmlake.schemas import MART_NAMES, MART_SCHEMAS
from filmlake.session import work_dir
from filmlake.sources import marts as mart_store

STAGING_VIEWS = ["stg_watched", "stg_ratings", "stg_diary", "stg_likes", "stg_watchlist", "stg_catalog"]


def stage(spark: SparkSession, root: str, staging_dir: str, film_docs: DataFrame | None = None) -> FilmData:
    """Store the current logs and the parsed catalog, and register the staging views over them.

    The metadata documents are parsed once here and written to `staging_dir`;
    every mart then reads the stored typed catalog instead of parsing again.
    `film_docs` is the metadata cache where `root` has none of its own.
    """
    docs = film_docs if film_docs is not None else FilmData(spark, root).film_docs
    path = f"{staging_dir}/catalog"
    catalog.parsed_catalog(docs).write.mode("overwrite").parquet(path)
    staged = FilmData(spark, root, spark.read.parquet(path), store_current_logs(spark, root, f"{staging_dir}/logs"))
    for view in STAGING_VIEWS:
        getattr(staged, view).createOrReplaceTempView(view)
    return staged


def mart_tables(d: FilmData) -> dict[str, DataFrame]:
    """The eight mart tables, each in its declared column order."""
    tables = {
        "mart_movies": marts.mart_movies(d.catalog, d.stg_ratings),
        "mart_watchlist": d.mart_watchlist,
        "mart_rating_stats": marts.mart_rating_stats(d.stg_ratings),
        "mart_movie_genres": catalog.movie_genres(d.catalog),
        "mart_movie_countries": catalog.movie_countries(d.catalog),
        "mart_movie_origin": catalog.movie_origin(d.catalog),
        "mart_movie_crew": catalog.movie_crew(d.catalog),
        "mart_movie_cast": catalog.movie_cast(d.catalog),
    }
    return {n: tables[n].select(*MART_SCHEMAS[n].fieldNames()) for n in MART_NAMES}


def row_counts(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """Row count of each committed mart, read back from storage."""
    parts = []
    for name in names:
        df = mart_store.read_mart(spark, out_dir, name)
        parts.append(df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_into(spark: SparkSession, root: str, out_dir: str, film_docs: DataFrame | None = None) -> DataFrame:
    """Stage and write all marts into `out_dir`; returns their row counts."""
    d = stage(spark, root, f"{out_dir}/_staging/{mart_store.new_version_id()}", film_docs)
    mart_store.write_marts(spark, mart_tables(d), out_dir)
    return row_counts(spark, out_dir, MART_NAMES)


def build_marts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Batch build of the serving layer from current rows (by default into a new
    folder under the checkpoint root)."""
    return build_into(spark, root, out_dir or work_dir(spark, "marts"))


def resume_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild into a folder that already holds a previous (finished or stopped)
    run.  Each mart is committed whole, so the result equals one clean run."""
    return build_into(spark, root, out_dir or work_dir(spark, "marts"))


def write_marts_twice(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the marts twice to the same folder and read them back: the counts are
    those of one write, since each write replaces the mart whole."""
    out_dir = out_dir or work_dir(spark, "marts")
    d = stage(spark, root, f"{out_dir}/_staging/{mart_store.new_version_id()}")
    tables = mart_tables(d)
    mart_store.write_marts(spark, tables, out_dir)
    mart_store.write_marts(spark, tables, out_dir)
    return row_counts(spark, out_dir, MART_NAMES)


def load_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per mart name: present, rows loaded (0 when missing) and declared width."""
    rows = []
    for name, (df, present) in mart_store.load_marts(spark, out_dir).items():
        rows.append(df.select(F.lit(name).alias("table_name"), F.lit(present).alias("present"),
                              F.count(F.lit(1)).alias("n_rows"),
                              F.lit(len(MART_SCHEMAS[name].fields)).alias("n_columns")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
