"""Physical plan shape: no Python in the hot path, pushdown, partial top-k."""

import os

from filmlake.operators import staging as staging_ops
from filmlake.plans import build, dashboard, enrich, staging
from filmlake.plans.context import FilmData


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_marts_and_figures(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (dashboard.kpi_by_user(spark, root), build.mart_tables(FilmData(spark, root))["mart_movies"],
               dashboard.top_directors(spark, root), enrich.lookup_with_fallback(spark, root)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scans_prune_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    p = plan(dashboard.weekly_activity(spark, root))
    assert "ReadSchema: struct<user_id:bigint,export_id:bigint,entry_date:string>" in p


def test_year_filter_reaches_the_scan(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    path = str(tmp_path / "watched")
    staging.stg_watched(spark, root).write.parquet(path)
    p = plan(staging_ops.year_filter(spark.read.parquet(path), "watch_date", 2024))
    assert "PushedFilters: [IsNotNull(watch_date), GreaterThanOrEqual(watch_date,2024-01-01)" in p


def test_per_user_top_k_limits_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    p = plan(dashboard.top_genres(spark, root))
    assert p.count("WindowGroupLimit") >= 2
    g = plan(dashboard.top_genres_global(spark, root))
    assert "TakeOrderedAndProject" in g


def test_global_mean_is_a_scalar_subquery(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    p = plan(build.mart_tables(FilmData(spark, root))["mart_rating_stats"])
    assert "Subquery" in p and "CartesianProduct" not in p and "NestedLoopJoin" not in p
