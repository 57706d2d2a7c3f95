"""Results worked out by hand for damaged files, JSON checks, correlation and one-user requests."""

import os

from pyspark.sql import functions as F

from filmlake.functions.parsing import is_json_object
from filmlake.operators.activity import rating_correlation
from filmlake.operators.marts import mart_rating_stats
from filmlake.plans import dashboard


def test_json_object_needs_to_be_the_only_value(spark):
    texts = {'{"a":1}': True, '{"a":1}\n': True, "{}": True, '{"a":1} {"b":2}': False, '{"a":1}}': False,
             "[1]": False, "": False, '{"a":1},{"b":2}': False, "null": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_correlation_is_null_for_a_constant_side(spark):
    points = [(1, 7.1, float(r)) for r in range(1, 8)] + [(2, 1.0, 2.0), (2, 2.0, 4.0), (2, 3.0, 6.0)]
    df = spark.createDataFrame(points, "user_id long, vote_average double, user_rating_scaled double")
    got = {r.user_id: r["corr"] for r in rating_correlation(df).collect()}
    assert got[1] is None
    assert abs(got[2] - 1) < 1e-12


def test_rating_stats_compare_with_the_mean_of_all_ratings(spark):
    ratings = spark.createDataFrame(
        [(1, "A", 2000, 4.0), (1, "B", 2001, 2.0), (2, "A", 2000, 3.0)],
        "user_id long, movie_title string, release_year int, rating_value double").withColumn("rating_date", F.lit(None).cast("date"))
    rows = mart_rating_stats(ratings).collect()
    assert sorted((r.user_id, r.movie_title, r.rating_diff) for r in rows) == [(1, "A", 1.0), (1, "B", -1.0), (2, "A", 0.0)]
    assert len({r.comparison for r in rows}) == 3


def test_dashboard_of_one_user_shows_only_that_user(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    user = dashboard.top_genres(spark, small).first()["user_id"]
    panels = dashboard.dashboard_year(spark, small, user_id=user).groupBy("panel").agg(
        F.min("user_id").alias("a"), F.max("user_id").alias("b")).collect()
    assert {(r.a, r.b) for r in panels} == {(user, user)}
    assert {"top_directors", "top_cast", "popularity_vs_rating"} <= {r.panel for r in panels}
