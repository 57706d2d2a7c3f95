"""Column functions on small hand-built rows, dirty values included."""

import datetime as dt

from pyspark.sql import functions as F

from filmlake.functions import parsing


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_date_accepts_only_real_dates(spark):
    vals = ["2020-01-05", "2020-1-5", " 2022-11-05", "2020-01", "", "2021-02-30", "2023/05/01",
            "05/01/2023", "12020-01-01", None]
    got = one_col(spark, vals, parsing.parse_date)
    assert got == [dt.date(2020, 1, 5), dt.date(2020, 1, 5), dt.date(2022, 11, 5)] + [None] * 7
    bad = one_col(spark, vals, parsing.is_bad_date)
    assert bad == [False, False, False, True, True, True, True, True, True, False]


def test_parse_number_and_year(spark):
    vals = ["4", "4.0", " 3.5 ", "", "abc", "1e3", None, "-0.5"]
    assert one_col(spark, vals, parsing.parse_number) == [4.0, 4.0, 3.5, None, None, None, None, -0.5]
    years = ["1999", "1999.0", " 2001 ", "", "NA", None, "99999999999"]
    assert one_col(spark, years, parsing.parse_year) == [1999, 1999, 2001, None, None, None, None]


def test_decades(spark):
    assert one_col(spark, [1999, 2000, 1990], parsing.decade_label, "int") == ["1990s", "2000s", "1990s"]
    assert one_col(spark, ["1990s", "2010s"], parsing.decade_from_label) == [1990, 2010]


def test_json_object_check(spark):
    assert one_col(spark, ['{"a": 1}', '[1]', 'nope', '', '{"a": 1} junk', None], parsing.is_json_object) == [
        True, False, False, False, False, False]
