"""Results kept current from landing log rows, on made-up rows, with stops and restarts between."""

import datetime as dt
import shutil

import pytest

from filmlake.schemas import EXPORTS_SCHEMA, LOG_TABLES
from filmlake.streaming import logs

COMMON = "user_id long, export_id long, entry_date string, film_name string, film_year string"
FILES = ["watched.csv", "ratings.csv", "watchlist.csv"]


def exports(spark, *rows):
    return spark.createDataFrame([(e, u, "", dt.datetime(2024, 1, day), files) for e, u, day, files in rows], EXPORTS_SCHEMA)


@pytest.fixture
def land(spark, tmp_path):
    """Lands (user, export, date, title, year) rows of one file."""
    def write(file, *rows):
        rated = file == "ratings.csv"
        schema = COMMON + (", rating string" if rated else "") + ", film_uri string"
        (spark.createDataFrame([(*r, *(["3"] if rated else []), "u") for r in rows], schema)
         .write.mode("append").parquet(f"{tmp_path}/landing/{LOG_TABLES[file]}.parquet"))

    for file in FILES:
        write(file)
    return write


def test_late_rows_count_and_newer_exports_replace(spark, tmp_path, land):
    root = str(tmp_path)
    monday, next_monday = dt.date(2024, 1, 1), dt.date(2024, 1, 8)

    def after(*uploads):
        logs.count_weeks(spark, f"{root}/landing", root, files_per_batch=1).awaitTermination()
        return {tuple(r) for r in logs.weekly_activity(spark, root, exports(spark, *uploads)).collect()}

    first, other = (1, 10, 2, FILES), (3, 20, 3, FILES)
    land("watched.csv", (10, 1, "2024-01-02", "A", "2000"), (10, 1, "2024-01-02", "A", "2000"), (10, 1, "bad", "B", None), (20, 3, "2024-01-09", "A", None))
    assert after(first, other) == {(10, monday, 2), (20, next_monday, 1)}
    # Rows of a known upload that arrive long after it, for an old week.
    land("watched.csv", (10, 1, "2024-01-07", "C", "2000"))
    assert after(first, other) == {(10, monday, 3), (20, next_monday, 1)}
    assert after(first, other) == {(10, monday, 3), (20, next_monday, 1)}
    land("watched.csv", (10, 2, "2024-01-08", "C", "2000"))
    assert after(first, other, (2, 10, 5, FILES)) == {(10, next_monday, 1), (20, next_monday, 1)}
    assert after(first, other, (2, 10, 5, FILES), (4, 20, 6, ["ratings.csv"])) == {(10, next_monday, 1)}


def test_a_repeated_batch_counts_once(spark, tmp_path, land):
    root = str(tmp_path)
    land("watched.csv", (10, 1, "2024-01-02", "A", "2000"))
    logs.count_weeks(spark, f"{root}/landing", root).awaitTermination()
    # As after a stop between storing the batch and noting it as done.
    shutil.rmtree(f"{root}/checkpoint/commits")
    logs.count_weeks(spark, f"{root}/landing", root).awaitTermination()
    assert [r.n for r in logs.weekly_activity(spark, root, exports(spark, (1, 10, 2, FILES))).collect()] == [1]


def test_each_new_film_is_told_once(spark, tmp_path, land):
    root = str(tmp_path)
    cache = spark.createDataFrame([("Known", 2000), ("Undated", None)], "film_name string, film_year int")

    def feed():
        logs.watch_for_films(spark, f"{root}/landing", root, cache).awaitTermination()
        stored = spark.read.parquet(f"{root}/new_films").filter("batch >= 0")
        return sorted(((r.movie_title, r.release_year) for r in stored.collect()), key=repr)

    land("watched.csv", (10, 1, "2024-01-02", "New", "2001.0"), (10, 1, "2024-01-02", "Known", "2000"), (10, 1, None, None, "2000"))
    land("ratings.csv", (10, 1, "2024-01-02", "New", "2001"), (20, 3, None, "Undated", ""))
    assert feed() == [("New", 2001)]
    land("watchlist.csv", (20, 3, "2024-01-02", "New", "2001"), (20, 3, "2024-01-02", "New", None))
    land("watched.csv", (10, 1, "2024-01-02", "New", "2001"), (30, 5, "2024-01-02", "Gone", "1999"))
    assert feed() == [("Gone", 1999), ("New", 2001), ("New", None)]
    shutil.rmtree(f"{root}/checkpoint/commits")
    assert feed() == [("Gone", 1999), ("New", 2001), ("New", None)]
    # User 30's latest export no longer has the file that wanted "Gone".
    known = exports(spark, (1, 10, 2, FILES), (3, 20, 3, FILES), (5, 30, 3, FILES), (6, 30, 4, []))
    assert sorted(map(tuple, logs.new_films(spark, root, known).collect()), key=repr) == [("New", 2001), ("New", None)]
