"""Predicting how a user would rate a film, from the ratings of all users.

A rating is explained by four parts: the mean of all ratings, how generously the
user rates, how well the film is rated, and how the user's taste agrees with the
film.  The last part comes from matrix factorisation by alternating least
squares, which keeps users and films in blocks on the executors.

A tenth of the rated user-film pairs is kept apart.  It decides how far each
part is trusted, so that parts which only repeat the noise of the other ratings
fade out and the mean remains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.keys import join_nullsafe
from filmlake.operators.ordering import numbered
from filmlake.schemas import FILM_KEY
from filmlake.session import checkpoint_root

LOWEST, HIGHEST = 0.5, 5.0
PARTS = ["generosity", "quality", "agreement"]


@dataclass(frozen=True)
class Learning:
    """How tastes are learned.

    `damping` is the number of ratings at which half of a user's or film's own
    deviation counts.  A film with more than `ratings_per_item` ratings is
    learned as several items, each from its own share of the users, so no single
    task has to hold all ratings of a film that everybody knows.
    """

    factors: int = 8
    iterations: int = 8
    penalty: float = 0.1
    damping: float = 10.0
    ratings_per_item: int = 1_000_000
    seed: int = 17


@dataclass(frozen=True)
class Taste:
    """Learned tastes: `users` and `films` with their deviations and factors, and the trust in each of `PARTS`."""

    mean: float
    trust: tuple[float, ...]
    users: DataFrame
    films: DataFrame
    items: DataFrame


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Mean valid rating per user and film with a title."""
    valid = F.col("rating_value").between(LOWEST, HIGHEST) & F.col("movie_title").isNotNull()
    return ratings.filter(valid).groupBy("user_id", *FILM_KEY).agg(F.avg("rating_value").alias("rating"))


def _deviation(expected: Column, damping: float) -> Column:
    return F.sum(F.col("rating") - expected) / (F.count(F.lit(1)) + damping)


def _item(user: Column) -> Column:
    """The item that stands for a film towards this user."""
    return (F.col("first_item") + F.pmod(F.xxhash64(user), F.col("n_items"))).cast("int")


def _explained(pairs: DataFrame, taste: Taste) -> DataFrame:
    """`pairs` of user and film with the columns `PARTS`; 0 for what is not known of a user or film."""
    known = join_nullsafe(join_nullsafe(pairs, taste.users, ["user_id"], "left"), taste.films, FILM_KEY, "left")
    placed = join_nullsafe(known.withColumn("item", _item(F.col("user_id"))), taste.items, ["item"], "left")
    agreement = F.aggregate(F.zip_with("user_factors", "film_factors", lambda a, b: (a * b).cast("double")),
                            F.lit(0.0), lambda total, x: total + x)
    return placed.withColumn("agreement", agreement).select(
        *pairs.columns, *[F.coalesce(part, F.lit(0.0)).alias(part) for part in PARTS])


def _trust(apart: DataFrame, taste: Taste) -> tuple[float, ...]:
    """Least-squares weights of `PARTS` over the pairs kept apart, from sums of products.

    The added diagonal keeps weights near 0 where few pairs speak for them.
    """
    columns = [*(F.col(p) for p in PARTS), F.col("rating") - taste.mean]
    products = [F.coalesce(F.sum(a * b), F.lit(0.0)) for a in columns[:-1] for b in columns]
    sums = np.array(_explained(apart, taste).agg(*products).first(), float).reshape(len(PARTS), -1)
    return tuple(np.clip(np.linalg.solve(sums[:, :-1] + 5 * np.eye(len(PARTS)), sums[:, -1]), 0, 1).tolist())


def learn(ratings: DataFrame, how: Learning = Learning()) -> Taste:
    """Learn from staged rating rows.  Without any valid rating every prediction is the middle of the scale."""
    spark = ratings.sparkSession
    checkpoint_root(spark)
    pairs = rated_pairs(ratings).withColumn("apart", F.pmod(F.xxhash64(F.lit(how.seed), "user_id", *FILM_KEY), F.lit(10)) == 0)
    pairs = pairs.checkpoint()
    seen = pairs.filter(~F.col("apart"))
    mean = seen.agg(F.avg("rating")).first()[0]
    if mean is None:
        mean = pairs.agg(F.coalesce(F.avg("rating"), F.lit((LOWEST + HIGHEST) / 2))).first()[0]

    users = numbered(seen.groupBy("user_id").agg(_deviation(F.lit(mean), how.damping).alias("generosity")), [F.col("user_id")], "user")
    by_user = join_nullsafe(seen, users, ["user_id"])
    films = by_user.groupBy(*FILM_KEY).agg(
        _deviation(F.lit(mean) + F.col("generosity"), how.damping).alias("quality"),
        F.ceil(F.count(F.lit(1)) / how.ratings_per_item).alias("n_items"))
    items = films.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_items") - 1)))
    films = numbered(items, [*map(F.col, FILM_KEY), F.col("part")], "first_item").filter("part = 0").drop("part")

    left = F.col("rating") - mean - F.col("generosity") - F.col("quality")
    entries = join_nullsafe(by_user, films, FILM_KEY).select(
        F.col("user").cast("int").alias("user"), _item(F.col("user_id")).alias("item"), left.cast("float").alias("left")).checkpoint()
    no_factors = "id int, features array<float>"
    user_factors = item_factors = spark.createDataFrame([], no_factors)
    if not entries.isEmpty():
        blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        model = ALS(rank=how.factors, maxIter=how.iterations, regParam=how.penalty, seed=how.seed, userCol="user", itemCol="item",
                    ratingCol="left", numUserBlocks=blocks, numItemBlocks=blocks).fit(entries)
        user_factors, item_factors = model.userFactors, model.itemFactors
    with_factors = join_nullsafe(users.withColumn("id", F.col("user").cast("int")), user_factors, ["id"], "left")
    taste = Taste(mean, (0.0,) * len(PARTS), with_factors.select("user_id", "generosity", F.col("features").alias("user_factors")).checkpoint(),
                  films, item_factors.select(F.col("id").alias("item"), F.col("features").alias("film_factors")).checkpoint())
    return Taste(mean, _trust(pairs.filter("apart"), taste), taste.users, taste.films, taste.items)


def predict(pairs: DataFrame, taste: Taste) -> DataFrame:
    """`pairs` (`user_id` and film) with the `predicted_rating`, within the rating scale and never null."""
    expected = sum((F.col(part) * weight for part, weight in zip(PARTS, taste.trust, strict=True)), F.lit(taste.mean))
    return _explained(pairs, taste).select(
        *pairs.columns, F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), expected)).alias("predicted_rating"))


def unseen_watchlist(watchlist: DataFrame, watched: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each user's distinct watchlist films with a title that the user neither watched nor rated."""
    key = ["user_id", *FILM_KEY]
    wanted = watchlist.filter(F.col("movie_title").isNotNull()).select(*key).distinct()
    known = watched.select(*key).unionByName(ratings.select(*key)).distinct()
    return join_nullsafe(wanted, known, key, "left_anti")


def rank_watchlist(watchlist: DataFrame, watched: DataFrame, ratings: DataFrame, how: Learning = Learning()) -> DataFrame:
    """Each user's unseen watchlist films, the one the user would probably rate best first."""
    predicted = predict(unseen_watchlist(watchlist, watched, ratings), learn(ratings, how))
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted_rating"), *FILM_KEY)
    return predicted.select("user_id", F.row_number().over(order).alias("rank"), *FILM_KEY, "predicted_rating")
