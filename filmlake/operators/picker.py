"""Watchlist roulette: facet filters, candidate records and reproducible picks.

Filters that depend on bridge tables (genre, director, actor) are semi-joins
against the bridge rows of the catalog, so a watchlist row is kept at most once
however many of its genres or people match.  The random order is an MD5 hash
of seed, user and film, identical in every engine and on every rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.parsing import decade, decade_from_label, decade_label
from filmlake.operators.keys import join_nullsafe
from filmlake.schemas import FILM_KEY

DEFAULT_MIN_RUNTIME, DEFAULT_MAX_RUNTIME = 60, 240
DEFAULT_SEED = "roulette"
# Hex digits of the hash used to split one user's candidates into ordered buckets.
POSITION_BUCKET_DIGITS = 3


def watchlist_bridge(watchlist: DataFrame, bridge: DataFrame, cols: list[str]) -> DataFrame:
    """Watchlist rows paired with bridge rows of the same film (null-safe)."""
    return join_nullsafe(watchlist.select("user_id", *FILM_KEY), bridge.select(*FILM_KEY, *cols), FILM_KEY) \
        .select("user_id", *FILM_KEY, *cols)


def runtime_bounds(watchlist_mart: DataFrame) -> DataFrame:
    """Shortest and longest known watchlist runtime per user (defaults 60 and 240)
    and the top of the runtime slider, max(240, longest)."""
    b = watchlist_mart.groupBy("user_id").agg(F.min("runtime_minutes").alias("lo"),
                                               F.max("runtime_minutes").alias("hi"))
    hi = F.coalesce("hi", F.lit(DEFAULT_MAX_RUNTIME))
    return b.select("user_id", F.coalesce("lo", F.lit(DEFAULT_MIN_RUNTIME)).alias("min_runtime"),
                    hi.alias("max_runtime"),
                    F.greatest(F.lit(DEFAULT_MAX_RUNTIME), hi).alias("slider_max"))


def _films_with(bridge: DataFrame, cond) -> DataFrame:
    return bridge.filter(cond).select(*FILM_KEY).distinct()


def pick_by_genre(mart: DataFrame, genres_bridge: DataFrame, genres: list[str] | None) -> DataFrame:
    if not genres:
        return mart
    films = _films_with(genres_bridge, F.col("genre_name").isin(list(genres)))
    return join_nullsafe(mart, films, FILM_KEY, "left_semi")


def pick_by_decade(mart: DataFrame, decades: list[str] | None) -> DataFrame:
    """Decades given as labels such as `1990s`."""
    if not decades:
        return mart
    wanted = [int(str(d).rstrip("s")) for d in decades]
    return mart.filter(decade("release_year").isin(wanted))


def pick_by_runtime(mart: DataFrame, max_runtime: int | None, bounds: DataFrame | None = None) -> DataFrame:
    """Runtime at most `max_runtime`; off for a user whose slider top is reached."""
    if max_runtime is None:
        return mart
    if bounds is None:
        bounds = runtime_bounds(mart)
    sb = bounds.select("user_id", "slider_max")
    keep = (F.lit(max_runtime) >= F.col("slider_max")) | (F.col("runtime_minutes") <= max_runtime)
    return mart.join(sb, "user_id", "left").filter(keep).drop("slider_max")


def pick_by_min_vote(mart: DataFrame, min_vote: float = 0.0) -> DataFrame:
    """Community vote at least `min_vote`; a film without a vote always drops."""
    return mart.filter(F.col("vote_average") >= min_vote)


def pick_by_director(mart: DataFrame, crew_bridge: DataFrame, director: str | None) -> DataFrame:
    if director is None:
        return mart
    return join_nullsafe(mart, _films_with(crew_bridge, F.col("name") == director), FILM_KEY, "left_semi")


def pick_by_actor(mart: DataFrame, cast_bridge: DataFrame, pattern: str | None) -> DataFrame:
    """Some top-billed actor's name matches the regex, case ignored (Unicode)."""
    if not pattern:
        return mart
    films = _films_with(cast_bridge, F.coalesce(F.col("name").rlike("(?iu)" + pattern), F.lit(False)))
    return join_nullsafe(mart, films, FILM_KEY, "left_semi")


def pick_candidates(mart: DataFrame, genres_bridge: DataFrame | None = None,
                    crew_bridge: DataFrame | None = None, cast_bridge: DataFrame | None = None,
                    genres: list[str] | None = None, decades: list[str] | None = None,
                    max_runtime: int | None = None, min_vote: float = 0.0,
                    director: str | None = None, actor: str | None = None) -> DataFrame:
    """All filters together; each one is optional.  Runtime bounds come from the
    whole watchlist, before any other filter."""
    bounds = runtime_bounds(mart) if max_runtime is not None else None
    out = pick_by_min_vote(mart, min_vote)
    out = pick_by_decade(out, decades)
    out = pick_by_runtime(out, max_runtime, bounds)
    out = pick_by_genre(out, genres_bridge, genres)
    out = pick_by_director(out, crew_bridge, director)
    return pick_by_actor(out, cast_bridge, actor)


def shuffle_hash(seed: str) -> F.Column:
    """Lower-case hex MD5 of `seed|user_id|movie_title|release_year` ('' for null)."""
    text = F.concat(F.lit(seed + "|"), F.col("user_id").cast("string"), F.lit("|"),
                    F.coalesce(F.col("movie_title"), F.lit("")), F.lit("|"),
                    F.coalesce(F.col("release_year").cast("string"), F.lit("")))
    return F.md5(F.encode(text, "UTF-8"))


def positions(df: DataFrame, by: list[str], order_col: str, bucket_col: str) -> DataFrame:
    """Row number per group in `order_col` order, without sorting a whole group in
    one task.

    `bucket_col` must be monotone in `order_col` (a prefix of it).  Rows are
    numbered inside (group, bucket), and each bucket is offset by the number of
    rows of the group in earlier buckets; the offsets come from a small count
    table of at most one row per (group, bucket).
    """
    sizes = df.groupBy(*by, bucket_col).agg(F.count(F.lit(1)).alias("_size"))
    w_off = Window.partitionBy(*by).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, bucket_col, F.coalesce(F.sum("_size").over(w_off), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy(*by, bucket_col).orderBy(order_col)
    numbered = df.withColumn("_local", F.row_number().over(w_in))
    return (numbered.join(offsets, [*by, bucket_col], "inner")
            .withColumn("position", (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_offset", "_local"))


def shuffled_candidates(candidates: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Reproducible random order of each user's candidates: position 1, 2, ..."""
    h = candidates.select("user_id", *FILM_KEY, shuffle_hash(seed).alias("_h"))
    h = h.withColumn("_bucket", F.substring("_h", 1, POSITION_BUCKET_DIGITS))
    return positions(h, ["user_id"], "_h", "_bucket").select("user_id", "position", *FILM_KEY)


def random_pick(candidates: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """One candidate per user, the first in the shuffled order (a min-hash
    aggregate, so no ordering of the candidates is needed)."""
    h = candidates.select("user_id", *FILM_KEY, shuffle_hash(seed).alias("_h"))
    return (h.groupBy("user_id").agg(F.min_by(F.struct(*FILM_KEY), "_h").alias("p"),
                                     F.count(F.lit(1)).alias("n_candidates"))
            .select("user_id", "p.movie_title", "p.release_year", "n_candidates"))


def candidates_json(candidates: DataFrame) -> DataFrame:
    """One JSON record per candidate row: title, year ('' when unknown), rating,
    runtime, poster ('' when missing) and overview ('' when missing)."""
    opts = {"ignoreNullFields": "false"}
    rest = [F.col("vote_average").alias("rating"), F.col("runtime_minutes").alias("runtime"),
            F.coalesce("poster_path", F.lit("")).alias("poster"),
            F.coalesce("overview", F.lit("")).alias("overview")]
    with_year = F.to_json(F.struct(F.col("movie_title").alias("title"),
                                   F.col("release_year").alias("year"), *rest), opts)
    no_year = F.to_json(F.struct(F.col("movie_title").alias("title"), F.lit("").alias("year"), *rest), opts)
    return candidates.select("user_id", F.when(F.col("release_year").isNull(), no_year)
                             .otherwise(with_year).alias("value"))


def facet_values(watched: DataFrame, watchlist_genres: DataFrame, watchlist_mart: DataFrame,
                 watchlist_directors: DataFrame) -> DataFrame:
    """Distinct values each filter offers per user: watch years, watchlist genres,
    decades and directors."""
    parts = [
        watched.select("user_id", F.lit("year").alias("facet"),
                       F.year("watch_date").cast("string").alias("value")),
        watchlist_genres.select("user_id", F.lit("genre").alias("facet"), F.col("genre_name").alias("value")),
        watchlist_mart.select("user_id", F.lit("decade").alias("facet"),
                              decade_label("release_year").alias("value")),
        watchlist_directors.select("user_id", F.lit("director").alias("facet"), F.col("name").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull()).distinct()


def decade_table(catalog: DataFrame) -> DataFrame:
    """Release years of the catalog with their decade, label and label read back."""
    years = catalog.select("release_year").filter(F.col("release_year").isNotNull()).distinct()
    return years.select("release_year", decade("release_year").alias("decade"),
                        decade_label("release_year").alias("label")) \
        .withColumn("decade_back", decade_from_label("label"))
