"""Data handed to users and repaired film keys, on small made-up tables."""

import datetime as dt
import glob
import json
import os

import pytest

from filmlake.operators.community import liked_together, similar_films
from filmlake.operators.repairs import with_film_keys
from filmlake.plans import staging
from filmlake.schemas import EXPORTS_SCHEMA, LOG_TABLES
from filmlake.sources.tables import read_table, table_path

LOG = "user_id long, export_id long, entry_date string, film_name string, film_year string, film_uri string"


@pytest.fixture
def stored(spark, tmp_path):
    """Exports of two users and five logs; the texts are made up to be awkward."""
    root = str(tmp_path / "tables")
    exports = [(1, 7, "a", dt.datetime(2025, 3, 1, 9, 5), ["watched.csv"]), (2, 8, "b", dt.datetime(2025, 3, 2), [])]
    spark.createDataFrame(exports, EXPORTS_SCHEMA).write.parquet(table_path(root, "exports"))
    rows = {"watch_log": [(7, 1, "2024-01-01", ' Say "hi"\r\n now ', "1999.0", "f1"), (7, 1, None, "", None, "f1"), (7, 1, None, "", None, "f1"),
                          (8, 2, "", "Other", "2001", "f2")],
            "rating_log": [(8, 2, "", "Other ", "2001.0", "f2"), (8, 2, "", "Another", "2001", "f2"), (9, 3, "", None, "", "f3")],
            "like_log": [(8, 2, "", "Untold", None, "f4"), (8, 2, "", "Untold", None, "f4"), (8, 2, "", "Told", "1990", "f4")]}
    for name in LOG_TABLES.values():
        spark.createDataFrame(rows.get(name, []), LOG).write.parquet(table_path(root, name))
    return root


def test_repaired_logs_need_no_second_repair(spark, stored, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    got = {r.film_uri: tuple(r)[1:] for r in staging.repair_film_keys(spark, stored, once).collect()}
    assert got == {"f1": ('Say "hi"\r\n now', 1999, 3, 3), "f2": ("Other", 2001, 3, 2), "f3": (None, None, 1, 0), "f4": ("Told", 1990, 3, 2)}
    again = {r.film_uri: tuple(r)[1:] for r in staging.repair_film_keys(spark, once, twice).collect()}
    assert again == {uri: (*row[:3], 0) for uri, row in got.items()}
    for name in LOG_TABLES.values():
        before, after = (read_table(spark, root, name).drop("film_name", "film_year") for root in (stored, once))
        assert sorted(map(repr, before.collect())) == sorted(map(repr, after.collect()))


def test_logs_are_not_sorted_to_repair_them(spark, stored):
    log = read_table(spark, stored, "watch_log")
    keys = spark.createDataFrame([("f1", "Named", 1999)], "film_uri string, movie_title string, release_year int")
    repaired = with_film_keys(log, keys)
    assert {(r.film_uri, r.film_name, r.film_year) for r in repaired.collect()} == {("f1", "Named", "1999"), ("f2", "Other", "2001")}
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_likes_of_busy_users_are_paired_in_several_groups(spark):
    likes = spark.createDataFrame([(u, f) for u in range(3) for f in range(40) if f % (u + 1) == 0], "user_id long, film long")
    whole, split = (sorted(map(tuple, liked_together(likes, n).collect())) for n in (500, 7))
    assert whole == split and len(whole) == 40 * 39 // 2


def test_similar_films_by_hand(spark):
    rows = [(1, "A", 2000), (1, "A", 2000), (1, "B", None), (1, "C", 1), (2, "A", 2000), (2, "B", None), (2, "C", 1), (3, "A", 2000), (3, None, 5), (1, "D", 1)]
    got = [tuple(r) for r in similar_films(spark.createDataFrame(rows, "user_id long, movie_title string, release_year int")).collect()]
    assert sorted(got, key=lambda r: (r[0], r[2])) == [
        ("A", 2000, 1, "B", None, 2, 2 / 3), ("A", 2000, 2, "C", 1, 2, 2 / 3), ("B", None, 1, "C", 1, 2, 1.0),
        ("B", None, 2, "A", 2000, 2, 2 / 3), ("C", 1, 1, "B", None, 2, 1.0), ("C", 1, 2, "A", 2000, 2, 2 / 3)]
