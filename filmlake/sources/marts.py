"""Mart storage with create-or-replace that readers see atomically.

Each write puts its tables into new version folders `<dir>/<table>/v-<id>`; only
when all of them are complete is one empty marker `<dir>/_commits/<id>` created.
Readers load a table's greatest committed version.  A run that stops half-way
leaves uncommitted folders nobody reads, and a rerun commits complete new
versions, so there is never a partial or doubled table, nor a set of tables from
two runs.  Old versions stay in place for time travel; their retention is an
operations choice outside the job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from filmlake.schemas import MART_SCHEMAS


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def new_version_id() -> str:
    """Sortable by write time, unique across concurrent writers."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _names(spark: SparkSession, path: str) -> set[str]:
    fs, p = _fs(spark, path)
    return {s.getPath().getName() for s in fs.listStatus(p)} if fs.exists(p) else set()


def committed_version(spark: SparkSession, out_dir: str, name: str) -> str | None:
    """Greatest committed version id of one table, or None."""
    written = {n.removeprefix("v-") for n in _names(spark, f"{out_dir}/{name}")}
    return max(written & _names(spark, f"{out_dir}/_commits"), default=None)


def commit_version(spark: SparkSession, out_dir: str, version: str) -> None:
    """Make the finished folders of `version` the ones that readers load."""
    fs, marker = _fs(spark, f"{out_dir}/_commits/{version}")
    fs.create(marker, True).close()


def write_marts(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> str:
    """Create-or-replace every given table under `out_dir` at once; returns the version id."""
    version = new_version_id()
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}/v-{version}")
    commit_version(spark, out_dir, version)
    return version


def read_mart(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    version = committed_version(spark, out_dir, name)
    if version is None:
        return None
    reader = spark.read.schema(MART_SCHEMAS[name]) if name in MART_SCHEMAS else spark.read
    return reader.parquet(f"{out_dir}/{name}/v-{version}")


def load_marts(spark: SparkSession, out_dir: str, names: list[str] | None = None) -> dict[str, tuple[DataFrame, bool]]:
    """Every mart for serving: (table, present); a missing mart is an empty
    table of its declared schema."""
    out = {}
    for name in names or list(MART_SCHEMAS):
        df = read_mart(spark, out_dir, name)
        out[name] = (df, True) if df is not None else (spark.createDataFrame([], MART_SCHEMAS[name]), False)
    return out
