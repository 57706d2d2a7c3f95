"""Viewing activity: watch rows joined to the catalog and counted over time.

Counting queries first collapse the watch log to one row per user and film
(`watch_counts`), a map-side-combined aggregate.  Only those pairs meet the
catalog, so a film that holds a large share of all watch rows costs one row
per user in the join instead of one per watch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.parsing import decade, decade_label, week_start, weekday_monday0
from filmlake.operators.catalog import movie_countries, movie_genres
from filmlake.operators.keys import join_nullsafe
from filmlake.schemas import FILM_KEY

# Weekday labels shown on the activity chart, Monday first.
WEEKDAY_LABELS = ["Lun", "Mar", "Mer", "Jeu", "Ven", "Sam", "Dim"]

WATCHED_FACTS = ["runtime_minutes", "vote_average", "popularity", "original_language"]


def watched_movies(watched: DataFrame, catalog: DataFrame, rating_agg: DataFrame) -> DataFrame:
    """Watch rows matched to the catalog (null-safe key) with the user's own mean
    rating of the film; unmatched watch rows drop."""
    cat = catalog.select(*FILM_KEY, *WATCHED_FACTS)
    ra = rating_agg.select("user_id", *FILM_KEY, "user_avg_rating")
    wm = join_nullsafe(watched.select("user_id", "watch_date", *FILM_KEY), cat, FILM_KEY)
    return join_nullsafe(wm, ra, ["user_id"] + FILM_KEY, "left") \
        .select("user_id", "watch_date", *FILM_KEY, *WATCHED_FACTS, "user_avg_rating")


def watch_counts(watched: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Number of watch rows per (`by` keys, film)."""
    keys = list(by if by is not None else ["user_id"]) + FILM_KEY
    return watched.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def watched_film_facts(watched: DataFrame, catalog: DataFrame, rating_agg: DataFrame | None = None,
                       by: list[str] | None = None, facts: list[str] | None = None) -> DataFrame:
    """Per (`by` keys, watched catalog film): the watch count `n` and catalog facts.

    Aggregates over watched_movies rows equal weighted aggregates over these rows.
    """
    by = list(by if by is not None else ["user_id"])
    cols = facts if facts is not None else WATCHED_FACTS
    out = join_nullsafe(watch_counts(watched, by), catalog.select(*FILM_KEY, *cols), FILM_KEY)
    if rating_agg is not None:
        out = join_nullsafe(out, rating_agg.select(*by, *FILM_KEY, "user_avg_rating"), by + FILM_KEY, "left")
    return out


def viewed_films(watched: DataFrame, catalog: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per (`by` keys, watched film): the watch count `n`, whether the film is `in_catalog`, and its runtime and popularity."""
    known = catalog.select(*FILM_KEY, "runtime_minutes", "popularity", F.lit(True).alias("in_catalog"))
    return join_nullsafe(watch_counts(watched, by), known, FILM_KEY, "left")


def film_profile(watched: DataFrame, catalog: DataFrame, rating_agg: DataFrame) -> DataFrame:
    """Per user and watched film: the watch count `n`, the user's mean rating and every catalog fact that watches are counted by.

    Films that the catalog lacks stay, without `in_catalog`.  The catalog's lists
    are joined last, so that they are not shuffled with each user's films.
    """
    keys = ["user_id", *FILM_KEY]
    rated = join_nullsafe(watch_counts(watched), rating_agg.select(*keys, "user_avg_rating"), keys, "left")
    known = catalog.select(*FILM_KEY, *WATCHED_FACTS, "origin_countries", "genres", F.col("production_countries.name").alias("countries"),
                           F.lit(True).alias("in_catalog"))
    return join_nullsafe(rated, known, FILM_KEY, "left")


def per_watch(facts: DataFrame) -> DataFrame:
    """The rows of rated films, each as often as the user watched the film."""
    return (facts.filter(F.col("user_avg_rating").isNotNull())
            .select("user_id", *FILM_KEY, *WATCHED_FACTS, "user_avg_rating", F.explode(F.sequence(F.lit(1), "n"))).drop("col"))


def watched_genres(watched: DataFrame, catalog: DataFrame) -> DataFrame:
    return join_nullsafe(watched.select("user_id", "watch_date", *FILM_KEY), movie_genres(catalog), FILM_KEY)


def watched_countries(watched: DataFrame, catalog: DataFrame) -> DataFrame:
    return join_nullsafe(watched.select("user_id", "watch_date", *FILM_KEY), movie_countries(catalog), FILM_KEY)


def watch_streaks(watched: DataFrame) -> DataFrame:
    """Per user, the longest run of consecutive days with a watch (the earliest of equal ones)."""
    days = watched.filter(F.col("watch_date").isNotNull()).select("user_id", "watch_date").distinct()
    # Within a run, date and row number grow together.
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("watch_date"))
    runs = days.withColumn("run", F.date_sub("watch_date", nth)).groupBy("user_id", "run").agg(
        F.count(F.lit(1)).cast("int").alias("streak_days"), F.min("watch_date").alias("start_date"),
        F.max("watch_date").alias("end_date"))
    longest = F.struct("streak_days", -F.unix_date("start_date"))
    return runs.groupBy("user_id").agg(
        F.max_by(F.struct("streak_days", "start_date", "end_date"), longest).alias("s")).select("user_id", "s.*")


def rewatch_films(watched: DataFrame) -> DataFrame:
    """Per user, the films watched on more than one date, with the first and the last."""
    return (watched.filter(F.col("movie_title").isNotNull() & F.col("watch_date").isNotNull())
            .groupBy("user_id", *FILM_KEY, "watch_date").agg(F.lit(1).alias("day"))
            .groupBy("user_id", *FILM_KEY)
            .agg(F.count("day").alias("n_watches"), F.min("watch_date").alias("first_watch_date"),
                 F.max("watch_date").alias("last_watch_date"))
            .filter("n_watches > 1"))


def decade_genre_counts(watched: DataFrame, catalog: DataFrame) -> DataFrame:
    """Watches per user, release decade and genre."""
    films = join_nullsafe(watch_counts(watched), movie_genres(catalog), FILM_KEY)
    return (films.filter(F.col("genre_name").isNotNull() & F.col("release_year").isNotNull())
            .groupBy("user_id", decade("release_year").alias("decade"), "genre_name").agg(F.sum("n").alias("n")))


def weekly_activity(watched: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by if by is not None else ["user_id"])
    return (watched.filter(F.col("watch_date").isNotNull())
            .groupBy(*by, week_start("watch_date").alias("week")).agg(F.count(F.lit(1)).alias("n")))


def weekly_rating(ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by if by is not None else ["user_id"])
    return (ratings.filter(F.col("rating_date").isNotNull())
            .groupBy(*by, week_start("rating_date").alias("week"))
            .agg(F.avg("rating_value").alias("mean_rating")))


def weekday_activity(watched: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Seven rows per group with dated watch rows, Monday first, zero-filled.

    The counts are aggregated first; each group's seven slots are generated from
    the small per-group result, never from the log rows.
    """
    by = list(by if by is not None else ["user_id"])
    counts = (watched.filter(F.col("watch_date").isNotNull())
              .groupBy(*by, weekday_monday0("watch_date").alias("weekday"))
              .agg(F.count(F.lit(1)).alias("n")))
    days = F.array(*[F.struct(F.lit(i).alias("weekday"), F.lit(lbl).alias("label"))
                     for i, lbl in enumerate(WEEKDAY_LABELS)])
    groups = counts.select(*by).distinct()
    slots = groups.select(*by, F.inline(days))
    return (slots.join(counts, by + ["weekday"], "left")
            .select(*by, "weekday", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def decade_stats(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Watches and mean user rating per release decade (weighted film facts)."""
    by = list(by if by is not None else ["user_id"])
    rated_n = F.when(F.col("user_avg_rating").isNotNull(), F.col("n"))
    return (facts.filter(F.col("release_year").isNotNull())
            .groupBy(*by, decade("release_year").alias("decade"))
            .agg(F.sum("n").alias("n"),
                 F.try_divide(F.sum(F.col("user_avg_rating") * F.col("n")), F.sum(rated_n)).alias("mean_rating"))
            .select(*by, "decade", decade_label("decade").alias("decade_label"), "n", "mean_rating"))


def release_year_counts(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by if by is not None else ["user_id"])
    return (facts.filter(F.col("release_year").isNotNull())
            .groupBy(*by, "release_year").agg(F.sum("n").alias("n")))


def country_counts(watched: DataFrame, catalog: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Watches per production country (a film with two countries counts in both)."""
    by = list(by if by is not None else ["user_id"])
    pairs = join_nullsafe(watch_counts(watched, by), movie_countries(catalog), FILM_KEY)
    return (pairs.filter(F.col("country_name").isNotNull())
            .groupBy(*by, "country_name").agg(F.sum("n").alias("n")))


def genre_counts(watched: DataFrame, catalog: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by if by is not None else ["user_id"])
    pairs = join_nullsafe(watch_counts(watched, by), movie_genres(catalog), FILM_KEY)
    return (pairs.filter(F.col("genre_name").isNotNull())
            .groupBy(*by, "genre_name").agg(F.sum("n").alias("n")))


def language_counts(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by if by is not None else ["user_id"])
    return (facts.filter(F.col("original_language").isNotNull())
            .groupBy(*by, "original_language").agg(F.sum("n").alias("n")))


def origin_counts(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Watches per origin country code; `facts` must carry `origin_countries`."""
    by = list(by if by is not None else ["user_id"])
    return listed_counts(facts, "origin_countries", "country_code", by)


def listed_counts(facts: DataFrame, values: str, name: str, by: list[str] | None = None) -> DataFrame:
    """Watches per value of the list column `values`, called `name` in the result."""
    by = list(by if by is not None else ["user_id"])
    return (facts.select(*by, "n", F.explode(values).alias(name))
            .filter(F.col(name).isNotNull())
            .groupBy(*by, name).agg(F.sum("n").alias("n")))


def runtime_histogram(facts: DataFrame, width: int = 10, by: list[str] | None = None) -> DataFrame:
    by = list(by if by is not None else ["user_id"])
    return (facts.filter(F.col("runtime_minutes").isNotNull())
            .groupBy(*by, (F.floor(F.col("runtime_minutes") / width) * width).cast("int").alias("bin_start"))
            .agg(F.sum("n").alias("n")))


def mean_runtime(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = list(by if by is not None else ["user_id"])
    known_n = F.when(F.col("runtime_minutes").isNotNull(), F.col("n"))
    return facts.groupBy(*by).agg(
        F.try_divide(F.sum(F.col("runtime_minutes") * F.col("n")), F.sum(known_n)).alias("mean_runtime"))


def user_vs_community(watched_rows: DataFrame) -> DataFrame:
    """Points (community vote, own rating on a 10-point scale) per watch row."""
    return (watched_rows.filter(F.col("vote_average").isNotNull() & F.col("user_avg_rating").isNotNull())
            .select("user_id", *FILM_KEY, "vote_average",
                    (F.col("user_avg_rating") * 2).alias("user_rating_scaled")))


def popularity_vs_rating(watched_rows: DataFrame) -> DataFrame:
    return (watched_rows.filter(F.col("popularity").isNotNull() & F.col("user_avg_rating").isNotNull())
            .select("user_id", *FILM_KEY, "popularity", "user_avg_rating"))


def rating_correlation(points: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pearson correlation of community vote and own rating; null for fewer than
    two points or a constant side.

    A side is constant when its least and greatest value are equal; its computed
    variance may differ from zero by rounding.
    """
    by = list(by if by is not None else ["user_id"])
    x, y = F.col("vote_average"), F.col("user_rating_scaled")
    return (points.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_points"), F.covar_pop(x, y).alias("cxy"),
                 F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
                 ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"))
            .select(*by, "n_points",
                    F.when(F.col("varies"),
                           F.try_divide(F.col("cxy"), F.sqrt(F.col("vx")) * F.sqrt(F.col("vy"))))
                    .alias("corr")))


def approx_distinct_films(watched: DataFrame, log2_registers: int = 14, by: list[str] | None = None) -> DataFrame:
    """HyperLogLog estimate of distinct films per group (null year is a value).

    The sketch of a user with few films is a short list; it only grows to its
    full 2^`log2_registers` bytes, with an error of 0.8 %, for very active users.
    """
    by = list(by if by is not None else ["user_id"])
    sketch = F.hll_sketch_agg(F.xxhash64(*FILM_KEY), F.lit(log2_registers))
    return (watched.filter(F.col("movie_title").isNotNull())
            .groupBy(*by).agg(F.hll_sketch_estimate(sketch).alias("n_films")))


def approx_runtime_median(facts: DataFrame, accuracy: int = 10000,
                          by: list[str] | None = None) -> DataFrame:
    """Approximate median runtime per group from a mergeable quantile sketch.

    Watch rows are regenerated from the per-film counts after the catalog join
    (`array_repeat`), so the sketch sees repeated watches without the join
    having to carry them.
    """
    by = list(by if by is not None else ["user_id"])
    rows = (facts.filter(F.col("runtime_minutes").isNotNull())
            .select(*by, F.explode(F.array_repeat("runtime_minutes", F.col("n").cast("int")))
                    .alias("runtime_minutes")))
    return rows.groupBy(*by).agg(
        F.percentile_approx("runtime_minutes", 0.5, accuracy).cast("int").alias("median_runtime"))
