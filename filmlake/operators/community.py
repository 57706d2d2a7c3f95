"""What all users together watch and like: weekly charts and films liked by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.parsing import week_start
from filmlake.operators.keys import join_nullsafe
from filmlake.operators.ordering import numbered
from filmlake.operators.rankings import top_k
from filmlake.operators.staging import drop_null_title
from filmlake.schemas import FILM_KEY

# Likes of one user that are paired with all the user's likes in one group.
PAIRED_LIKES = 500


def weekly_film_chart(watched: DataFrame, k: int = 10) -> DataFrame:
    """The films watched by the most users in each week, with their users of the week before.

    Users are made distinct before they are counted, so a film that everybody
    watches is spread over tasks by user.
    """
    rows = drop_null_title(watched).filter("watch_date is not null").select("user_id", *FILM_KEY, week_start("watch_date").alias("week"))
    users = rows.distinct().groupBy("week", *FILM_KEY).agg(F.count(F.lit(1)).alias("n_users"))
    by_film = Window.partitionBy(*FILM_KEY).orderBy("week")
    week_before = F.lag("week").over(by_film) == F.date_sub("week", 7)
    compared = users.withColumn("n_users_before", F.when(week_before, F.lag("n_users").over(by_film)).otherwise(F.lit(0)))
    order = [F.col("n_users").desc(), F.col("movie_title").asc(), F.col("release_year").asc_nulls_first()]
    return top_k(compared, k, order, ["week"]).select("week", "rank", *FILM_KEY, "n_users", "n_users_before")


def liked_together(likes: DataFrame, paired_likes: int = PAIRED_LIKES) -> DataFrame:
    """Pairs of films `a` < `b` with `n_common`, the users who like both; `likes` holds distinct (user_id, film).

    The likes of a user with many of them are dealt to several groups, each of
    which meets all of the user's likes, so no task has to pair them alone.
    """
    groups = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / paired_likes).cast("int").alias("groups"))
    dealt = likes.join(groups, "user_id")
    left = dealt.select("user_id", F.col("film").alias("a"), F.pmod(F.xxhash64("film"), F.col("groups")).cast("int").alias("part"))
    right = dealt.select("user_id", F.col("film").alias("b"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    return left.join(right, ["user_id", "part"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))


def similar_films(likes: DataFrame, k: int = 10, least_common: int = 2) -> DataFrame:
    """For each film the `k` films with the largest share of common users among those who like either.

    Films are numbered in the order of their keys first: pairs then travel as two
    numbers, and ties are broken by number as they would be by title and year.
    Films liked by fewer than `least_common` users have no partner and are left
    out before pairing.
    """
    known = drop_null_title(likes).select("user_id", *FILM_KEY).distinct()
    liked = known.groupBy(*FILM_KEY).agg(F.count(F.lit(1)).alias("n_likes")).filter(F.col("n_likes") >= least_common)
    films = numbered(liked, [F.col("movie_title").asc(), F.col("release_year").asc_nulls_first()], "film")
    pairs = liked_together(join_nullsafe(known, films, FILM_KEY).select("user_id", "film")).filter(F.col("n_common") >= least_common)

    sizes = films.select("film", "n_likes")
    either = F.col("n_a") + F.col("n_b") - F.col("n_common")
    compared = (pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
                .withColumn("similarity", F.col("n_common") / either))
    both_ways = compared.select(F.inline(F.array(
        F.struct(F.col("a").alias("film"), F.col("b").alias("similar"), "n_common", "similarity"),
        F.struct(F.col("b").alias("film"), F.col("a").alias("similar"), "n_common", "similarity"))))
    order = [F.col("similarity").desc(), F.col("n_common").desc(), F.col("similar").asc()]
    names = films.select("film", *FILM_KEY)
    return (top_k(both_ways, k, order, ["film"]).join(names, "film")
            .join(names.toDF("similar", "similar_title", "similar_year"), "similar")
            .select(*FILM_KEY, "rank", "similar_title", "similar_year", "n_common", "similarity"))
