"""Each job against its reference SQL (DuckDB) on the smallest and the odd tables."""

import os

import pytest

from filmlake.plans import build, catalog, dashboard, enrich, picker, staging
from filmlake.plans import sql as reference_sql
from tests.oracle_compare import diff, duck

MODULES = [build, catalog, dashboard, enrich, picker, staging]
JOB_NAMES = {"parse_year": "parse_year_values"}


def job(name):
    fn_name = JOB_NAMES.get(name, name)
    for m in MODULES:
        fn = getattr(m, fn_name, None)
        if fn is not None and fn.__module__ == m.__name__:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, folder, name):
    root, con = folder
    only_spark, only_sql, a, b = diff(job(name)(spark, root), con, reference_sql.load(name))
    assert (only_spark, only_sql) == (0, 0), (a, b)
