"""Rankings: per-group top-k lists of genres, people, ratings and watchlist films.

`top_k` numbers rows with `row_number()` over a window per group and keeps the
first k.  Spark plans this with a partial `WindowGroupLimit` before the
shuffle, so each map task forwards at most k rows per group and a very large
group never reaches one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.operators.keys import join_nullsafe
from filmlake.operators.marts import HIGHER, LOWER
from filmlake.schemas import FILM_KEY


# Users' films are dealt to this many times the usual number of partitions, since they unfold to many credits there.
PARTS_OF_CREDITS = 4


def top_k(df: DataFrame, k: int, order: list[Column], by: list[str] | None = None) -> DataFrame:
    """The first k rows per group in `order`, numbered `rank` = 1..k."""
    by = list(by if by is not None else ["user_id"])
    if not by:
        top = df.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_counts(counts: DataFrame, key: str, k: int = 10, by: list[str] | None = None) -> DataFrame:
    """Top-k values of `key` by count `n` descending, ties by value ascending."""
    by = list(by if by is not None else ["user_id"])
    return top_k(counts, k, [F.col("n").desc(), F.col(key).asc()], by).select(*by, "rank", key, "n")


def user_films(watched: DataFrame, ratings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Distinct (user, film) over watched, rated and watchlisted rows."""
    cols = ["user_id", *FILM_KEY]
    return watched.select(*cols).unionByName(ratings.select(*cols)).unionByName(watchlist.select(*cols)).distinct()


def rated_people(people: DataFrame, films: DataFrame, ratings: DataFrame, keys: list[str], one_profile: bool = False) -> DataFrame:
    """Credits `n` and `mean_rating` per user and `keys` (columns of the bridge rows `people`)
    among the user's films, each credit paired with the user's ratings of the film.

    Ratings are summarised per (user, film) first, so a film rated many times
    adds a count and a sum instead of repeating the credit rows: n = sum of
    max(1, ratings of the film), mean = sum of ratings / number of ratings.

    A film's credits stay one list until each user's films are together.  Unfolded
    before, they would fill every task with sums of all users.  The films of
    `one_profile` stay spread over the tasks.
    """
    rsum = ratings.groupBy("user_id", *FILM_KEY).agg(
        F.count(F.lit(1)).alias("r_rows"), F.count("rating_value").alias("r_known"),
        F.sum("rating_value").alias("r_sum"))
    weighted = join_nullsafe(films, rsum, ["user_id", *FILM_KEY], "left")
    credited = people.filter(F.col("name").isNotNull()).groupBy(*FILM_KEY).agg(F.collect_list(F.struct(*keys)).alias("credited"))
    found = join_nullsafe(weighted, credited, FILM_KEY).select("user_id", "r_rows", "r_known", "r_sum", "credited")
    if not one_profile:
        found = found.repartition(PARTS_OF_CREDITS * int(films.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id")
    credits = found.select("*", F.inline("credited")).drop("credited")
    return credits.groupBy("user_id", *keys).agg(
        F.sum(F.coalesce("r_rows", F.lit(1))).alias("n"),
        F.try_divide(F.sum("r_sum"), F.sum("r_known")).alias("mean_rating"))


def top_people(people: DataFrame, films: DataFrame, ratings: DataFrame, k: int, one_profile: bool = False) -> DataFrame:
    """People (crew or cast bridge rows) with the most credits among each user's films."""
    counted = rated_people(people, films, ratings, ["name"], one_profile)
    return top_k(counted, k, [F.col("n").desc(), F.col("name").asc()]).select("user_id", "rank", "name", "n", "mean_rating")


def people_by_rating(crew: DataFrame, cast: DataFrame, watched: DataFrame, ratings: DataFrame,
                     directors: int = 25, actors: int = 50) -> DataFrame:
    """Directors and actors of each user's watched films, best mean rating first; unrated people drop."""
    roles = crew.select(*FILM_KEY, "name", F.lit("director").alias("role")).unionByName(
        cast.select(*FILM_KEY, "name", F.lit("cast").alias("role")))
    films = watched.select("user_id", *FILM_KEY).distinct()
    rated = rated_people(roles, films, ratings, ["role", "name"]).filter(F.col("mean_rating").isNotNull())
    order = [F.col("mean_rating").desc(), F.col("n").desc(), F.col("name").asc()]
    return top_k(rated, max(directors, actors), order, ["user_id", "role"]) \
        .filter(F.col("rank") <= F.when(F.col("role") == "director", directors).otherwise(actors)) \
        .select("user_id", "role", "rank", "name", "n", "mean_rating")


def unseen_by_directors(people: DataFrame, crew: DataFrame, watched: DataFrame, watchlist: DataFrame,
                        catalog: DataFrame) -> DataFrame:
    """Films each user has not watched, by the directors among the user's ranked `people`.

    A film of several such directors appears once, under the one ranked best.

    The result grows with users times films, so its rows are made last and never
    shuffled: each user's director brings along which of their films the user has
    watched or listed, and which directors the user ranks ahead.
    """
    film = F.struct(*FILM_KEY)
    directors = people.filter(F.col("role") == "director").select("user_id", "name", "rank")
    earlier = Window.partitionBy("user_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    ranked = directors.withColumn("ahead", F.collect_list("name").over(earlier))

    credited = crew.filter(F.col("name").isNotNull()).groupBy(*FILM_KEY).agg(F.collect_set("name").alias("names"))
    films = (join_nullsafe(credited, catalog.select(*FILM_KEY, "vote_average"), FILM_KEY, "left")
             .select(*FILM_KEY, "vote_average", "names", F.explode("names").alias("name"))
             .withColumn("others", F.array_remove("names", F.col("name"))).drop("names"))

    logged = (watched.select("user_id", *FILM_KEY, F.lit(True).alias("seen"))
              .unionByName(watchlist.select("user_id", *FILM_KEY, F.lit(False).alias("seen"))).distinct())
    known = (join_nullsafe(logged, films.select(*FILM_KEY, "name"), FILM_KEY)
             .join(directors.select("user_id", "name"), ["user_id", "name"], "left_semi").groupBy("user_id", "name")
             .agg(F.collect_list(F.when(F.col("seen"), film)).alias("seen"), F.collect_list(F.when(~F.col("seen"), film)).alias("listed")))

    first = (F.size("others") == 0) | ~F.arrays_overlap("others", "ahead")
    return (ranked.join(known, ["user_id", "name"], "left").join(films, "name")
            .filter(first & ~F.coalesce(F.array_contains("seen", film), F.lit(False)))
            .select("user_id", *FILM_KEY, F.col("name").alias("director"), F.col("rank").alias("director_rank"), "vote_average",
                    F.coalesce(F.array_contains("listed", film), F.lit(False)).alias("on_watchlist")))


def top_vs_mean(stats: DataFrame, above: bool, k: int = 20) -> DataFrame:
    """Ratings furthest above (or below) the user's own mean."""
    label = HIGHER if above else LOWER
    diff = F.col("rating_diff").desc() if above else F.col("rating_diff").asc()
    order = [diff, F.col("movie_title").asc_nulls_first(), F.col("release_year").asc_nulls_first(),
             F.col("rating_date").asc_nulls_first()]
    return top_k(stats.filter(F.col("comparison") == label), k, order) \
        .select("user_id", "rank", *FILM_KEY, "rating_value", "rating_diff")


def watchlist_gems(watchlist_mart: DataFrame, min_vote: float = 7.5, k: int = 20,
                   watched: DataFrame | None = None) -> DataFrame:
    """Best community-rated watchlist films; optionally without films already watched."""
    rows = watchlist_mart.filter(F.col("vote_average") >= min_vote)
    if watched is not None:
        rows = join_nullsafe(rows, watched.select("user_id", *FILM_KEY), ["user_id", *FILM_KEY], "left_anti")
    order = [F.col("vote_average").desc(), F.col("movie_title").asc_nulls_first(),
             F.col("release_year").asc_nulls_first()]
    return top_k(rows, k, order).select("user_id", "rank", *FILM_KEY, "vote_average")


def as_one_profile(rows: DataFrame) -> DataFrame:
    """Rows of all users as if one user had logged them."""
    return rows.withColumn("user_id", F.lit(0).cast("long"))


def one_profile_rankings(crew: DataFrame, cast: DataFrame, films: DataFrame, ratings: DataFrame, stats: DataFrame,
                         watchlist_mart: DataFrame) -> DataFrame:
    """The ranked tables of the dashboard over all rows together, one `panel` under the other.

    `films` and `ratings` are the rows of one profile, `stats` compares every
    rating with the mean of all.  Many users share a film, so equal entries of the
    last three panels are taken once.
    """
    def once(rows: DataFrame, value: str) -> DataFrame:
        return as_one_profile(rows).dropDuplicates([*FILM_KEY, value])

    people = {"directors": top_people(crew, films, ratings, 25, one_profile=True),
              "cast": top_people(cast, films, ratings, 50, one_profile=True)}
    entries = {"above_mean": (top_vs_mean(once(stats, "rating_diff"), above=True), "rating_diff"),
               "below_mean": (top_vs_mean(once(stats, "rating_diff"), above=False), "rating_diff"),
               "gems": (watchlist_gems(once(watchlist_mart, "vote_average")), "vote_average")}
    none = F.lit(None)
    panels = [top.select(F.lit(panel).alias("panel"), "rank", "name", none.cast("string").alias("movie_title"),
                         none.cast("int").alias("release_year"), "n", F.col("mean_rating").alias("value"))
              for panel, top in people.items()]
    panels += [top.select(F.lit(panel).alias("panel"), "rank", none.cast("string").alias("name"), *FILM_KEY,
                          none.cast("long").alias("n"), F.col(value).alias("value"))
               for panel, (top, value) in entries.items()]
    return reduce(DataFrame.unionByName, panels)
