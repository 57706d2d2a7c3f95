"""Export changes, catalog audit and erasure on small made-up tables, with results worked out by hand."""

import datetime as dt
import json

from filmlake.operators.catalog import audit_catalog
from filmlake.operators.history import export_changes
from filmlake.schemas import EXPORTS_SCHEMA, EXPORT_FILES, FILM_DOCS_SCHEMA

LOG = "user_id long, export_id long, film_uri string, entry_date string"


def day(n):
    return dt.datetime(2024, 1, n)


def test_each_export_is_compared_with_the_one_before(spark):
    watched, liked = "watched.csv", "likes/films.csv"
    exports = spark.createDataFrame([
        (11, 1, "", day(2), [watched]), (10, 1, "", day(1), [watched]), (12, 1, "", day(2), [liked]), (13, 1, "", day(3), [watched]),
        (20, 2, "", day(1), [])], EXPORTS_SCHEMA)
    logs = {watched: spark.createDataFrame(
        [(1, 10, u, "a") for u in "abb"] + [(1, 11, u, d) for u, d in ("bz", "cz", "cy", "dz")] + [(1, 13, u, "a") for u in "bB"]
        + [(2, 11, "x", "wrong user"), (1, 12, "y", "file not listed")], LOG)}
    logs[liked] = spark.createDataFrame([(1, 12, "a", "a")], LOG)
    got = {(r.export_id, r.file): tuple(r)[2:] for r in export_changes(exports, logs).collect()}
    assert len(got) == 5 * len(EXPORT_FILES)
    assert {k: v for k, v in got.items() if any(v[2:])} == {
        (10, watched): (1, None, 2, 0, 0), (11, watched): (1, 10, 2, 1, 1), (12, watched): (1, 11, 0, 3, 0),
        (12, liked): (1, 11, 1, 0, 0), (13, watched): (1, 12, 2, 0, 0), (13, liked): (1, 12, 0, 1, 0)}
    assert got[20, watched] == (2, None, 0, 0, 0)


def test_audit_names_each_reason(spark):
    def doc(title, date, original=None):
        return json.dumps({"title": title, "original_title": original, "release_date": date})

    rows = [("Right", 2000, 1, doc(" RIGHT", "2000-05-01"), day(1)), ("Été", 2001, 2, doc("Summer", "2001-01-01", "été "), day(1)),
            ("Undated", None, 3, doc("undated", "1990-01-01"), day(1)), ("Wrong", 2000, 4, doc("Other", "2000-01-01"), day(1)),
            ("Untitled", 2000, 5, json.dumps({"release_date": "2000-01-01"}), day(1)), ("Remake", 2000, 6, doc("Remake", "1970-01-01"), day(1)),
            ("Twin", 2000, 7, doc("Twin", ""), day(1)), ("Twin", None, 7, doc("Twin", ""), day(1)),
            ("Mended", 2000, 7, doc("Twin", ""), day(1)), ("Mended", 2000, 8, doc("Mended", "2000-01-01"), day(2))]
    got = {tuple(r) for r in audit_catalog(spark.createDataFrame(rows, FILM_DOCS_SCHEMA)).collect()}
    assert got == {("Wrong", 2000, 4, "Other", True, 0, 1), ("Untitled", 2000, 5, None, True, 0, 1), ("Remake", 2000, 6, "Remake", False, -30, 1),
                   ("Twin", 2000, 7, "Twin", False, None, 2), ("Twin", None, 7, "Twin", False, None, 2)}
