"""Approximate figures against exact brute force on the given tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from filmlake.plans import dashboard
from filmlake.plans.context import FilmData


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_films_within_bound(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.user_id: r.n_films for r in dashboard.approx_distinct_films(spark, root).collect()}
    exact = {r.user_id: r.n for r in FilmData(spark, root).stg_watched.filter("movie_title is not null")
             .select("user_id", "movie_title", "release_year").distinct()
             .groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[u] - exact[u]) <= 0.05 * exact[u] + 1 for u in exact)
    again = {r.user_id: r.n_films for r in dashboard.approx_distinct_films(spark, root).collect()}
    assert again == got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_median_runtime_rank_within_bound(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = {r.user_id: r.median_runtime for r in dashboard.approx_runtime_median(spark, root).collect()}
    runtimes = {}
    for r in FilmData(spark, root).watched_movies.filter("runtime_minutes is not null") \
            .select("user_id", "runtime_minutes").collect():
        runtimes.setdefault(r.user_id, []).append(r.runtime_minutes)
    assert set(got) == set(runtimes)
    for u, vals in runtimes.items():
        vals.sort()
        n, target = len(vals), math.ceil(len(vals) / 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[u]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
