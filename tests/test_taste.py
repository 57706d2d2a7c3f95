"""Predicted ratings: errors on ratings kept from the model, and which films are ranked."""

import pytest
from pyspark.sql import functions as F

from filmlake.operators import taste
from filmlake.operators.taste import Learning
from filmlake.plans.context import FilmData

RATED = "user_id long, movie_title string, release_year int, rating_value double"


def error_against_mean(pairs, how=Learning()):
    """Squared error over a withheld tenth, divided by that of the mean of the others."""
    pairs = pairs.withColumn("withheld", F.rand(3) < 0.1).checkpoint()
    model = taste.learn(pairs.filter("not withheld").withColumnRenamed("rating", "rating_value"), how)
    told = taste.predict(pairs.filter("withheld").drop("withheld"), model)
    mean = pairs.filter("not withheld").agg(F.avg("rating")).first()[0]
    mine, plain = told.agg(F.avg((F.col("rating") - F.col("predicted_rating")) ** 2), F.avg((F.col("rating") - mean) ** 2)).first()
    return mine / plain


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_is_hardly_above_that_of_the_mean_on_ratings_without_pattern(spark, data_dir, folder):
    assert error_against_mean(taste.rated_pairs(FilmData(spark, f"{data_dir}/{folder}").stg_ratings)) <= 1.05


@pytest.mark.parametrize("ratings_per_item", [1_000_000, 10])
def test_opposite_tastes_are_learned(spark, ratings_per_item):
    # Even and odd users rate the same films 5 and 1 the other way round.
    pairs = spark.range(40 * 40).select(
        F.floor(F.col("id") / 40).alias("user_id"), F.concat(F.lit("Film "), F.col("id") % 40).alias("movie_title"),
        F.lit(None).cast("int").alias("release_year"))
    same = F.col("user_id") % 2 == F.pmod(F.xxhash64("movie_title"), F.lit(2))
    rated = pairs.withColumn("rating", F.when(same, 5.0).otherwise(1.0)).filter(F.rand(8) < 0.6)
    assert error_against_mean(rated, Learning(ratings_per_item=ratings_per_item)) <= 0.5


def test_only_unseen_films_are_ranked(spark):
    rated = [(u, f"F{f}", 2000, 5.0 if f < 3 else 1.0) for u in range(12) for f in range(6)]
    rated += [(0, "Bad value", 2000, 9.0), (0, None, 2000, 5.0), (1, "No value", 2000, None)]
    ratings = spark.createDataFrame(rated, RATED)
    films = "user_id long, movie_title string, release_year int"
    watchlist = [(99, "F5", 2000), (99, "F0", 2000), (99, "F0", 2000), (99, "F0", None), (99, "Seen", None), (99, None, 2000), (0, "F1", 2000),
                 (0, "Bad value", 2000), (0, "f1", 2000)]
    watched = spark.createDataFrame([(99, "Seen", None), (0, "F5", 2000)], films)
    got = taste.rank_watchlist(spark.createDataFrame(watchlist, films), watched, ratings).collect()
    assert {(r.user_id, r.movie_title, r.release_year) for r in got} == {(99, "F5", 2000), (99, "F0", 2000), (99, "F0", None), (0, "f1", 2000)}
    assert sorted((r.user_id, r["rank"]) for r in got) == [(0, 1), (99, 1), (99, 2), (99, 3)] and len(got) == 4
    assert all(0.5 <= r.predicted_rating <= 5 for r in got)
    by_film = {(r.movie_title, r.release_year): r["rank"] for r in got if r.user_id == 99}
    assert by_film["F0", 2000] < by_film["F5", 2000]


def test_without_ratings_the_middle_of_the_scale_is_expected(spark):
    films = "user_id long, movie_title string, release_year int"
    got = taste.rank_watchlist(spark.createDataFrame([(1, "A", 2000)], films), spark.createDataFrame([], films), spark.createDataFrame([], RATED))
    assert [tuple(r) for r in got.collect()] == [(1, 1, "A", 2000, 2.75)]
