"""Dashboard jobs: activity over time, key figures, rankings and comparisons.

Every job is per user (`user_id` first); `kpi_row` and `top_genres_global`
take all users as one profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.parsing import decade_label
from filmlake.operators import activity, community, history, kpis, rankings
from filmlake.operators.marts import mart_rating_stats, rating_stats_year
from filmlake.operators.staging import year_filter
from filmlake.plans.build import stage
from filmlake.plans.context import FilmData
from filmlake.session import work_dir


def watched_movies(spark: SparkSession, root: str) -> DataFrame:
    return FilmData(spark, root).watched_movies


def watched_genres(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return activity.watched_genres(d.stg_watched, d.catalog)


def watched_countries(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return activity.watched_countries(d.stg_watched, d.catalog)


def weekly_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekly_activity(FilmData(spark, root).stg_watched)


def weekly_rating(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekly_rating(FilmData(spark, root).stg_ratings)


def weekday_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekday_activity(FilmData(spark, root).stg_watched)


def decade_stats(spark: SparkSession, root: str) -> DataFrame:
    return activity.decade_stats(FilmData(spark, root).watched_facts(with_rating=True))


def release_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return activity.release_year_counts(FilmData(spark, root).watched_facts())


def country_counts(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return activity.country_counts(d.stg_watched, d.catalog)


def runtime_histogram(spark: SparkSession, root: str) -> DataFrame:
    return activity.runtime_histogram(FilmData(spark, root).watched_facts())


def mean_runtime(spark: SparkSession, root: str) -> DataFrame:
    return activity.mean_runtime(FilmData(spark, root).watched_facts())


def approx_runtime_median(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_runtime_median(FilmData(spark, root).watched_facts())


def approx_distinct_films(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_distinct_films(FilmData(spark, root).stg_watched)


def user_vs_community(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_vs_community(FilmData(spark, root).watched_movies)


def popularity_vs_rating(spark: SparkSession, root: str) -> DataFrame:
    return activity.popularity_vs_rating(FilmData(spark, root).watched_movies)


def rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    return activity.rating_correlation(activity.user_vs_community(FilmData(spark, root).watched_movies))


def kpi_counts(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return kpis.kpi_counts(d.stg_watched, d.stg_likes, d.users)


def kpi_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return kpis.kpi_mean_rating(d.stg_ratings, d.users)


def kpi_rewatch_rate(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return kpis.kpi_rewatch_rate(d.stg_diary, d.users)


def kpi_niche_score(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return kpis.kpi_niche_score(d.watched_facts(), d.users)


def kpi_runtime(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return kpis.kpi_runtime(d.watched_facts(), d.users)


def kpi_by_user(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return kpis.kpi_table(activity.viewed_films(d.stg_watched, d.catalog), d.stg_likes, d.stg_ratings, d.stg_diary, d.users)


def kpi_row(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return kpis.kpi_table(activity.viewed_films(d.stg_watched, d.catalog, by=[]), d.stg_likes, d.stg_ratings, d.stg_diary, by=[])


def top_genres(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return rankings.top_counts(activity.genre_counts(d.stg_watched, d.catalog), "genre_name", 10)


def top_genres_global(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return rankings.top_counts(activity.genre_counts(d.stg_watched, d.catalog, by=[]), "genre_name", 10, by=[])


def top_languages(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_counts(activity.language_counts(FilmData(spark, root).watched_facts()),
                               "original_language", 10)


def top_origins(spark: SparkSession, root: str) -> DataFrame:
    facts = FilmData(spark, root).watched_facts(extra=["origin_countries"])
    return rankings.top_counts(activity.origin_counts(facts), "country_code", 10)


def _films(d: FilmData) -> DataFrame:
    return rankings.user_films(d.stg_watched, d.stg_ratings, d.stg_watchlist)


def top_directors(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return rankings.top_people(d.mart_movie_crew, _films(d), d.stg_ratings, 25)


def top_cast(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return rankings.top_people(d.mart_movie_cast, _films(d), d.stg_ratings, 50)


def people_by_rating(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return rankings.people_by_rating(d.mart_movie_crew, d.mart_movie_cast, d.stg_watched, d.stg_ratings)


def unseen_by_directors(spark: SparkSession, root: str) -> DataFrame:
    """Films the user has not watched by the directors whose films the user rates best."""
    d = FilmData(spark, root)
    return rankings.unseen_by_directors(people_by_rating(spark, root), d.mart_movie_crew, d.stg_watched, d.stg_watchlist, d.catalog)


def watchlist_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Per user and month, the films put on the watchlist, those watched since and the days it took."""
    d = FilmData(spark, root)
    return history.watchlist_outcome(d.table("watchlist_log"), d.stg_watched)


def weekly_film_chart(spark: SparkSession, root: str) -> DataFrame:
    """The ten films watched by the most users in each week, next to the week before."""
    return community.weekly_film_chart(FilmData(spark, root).stg_watched)


def similar_films(spark: SparkSession, root: str) -> DataFrame:
    """For each film the ten films most often liked by the same users."""
    return community.similar_films(FilmData(spark, root).stg_likes)


def top_genres_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Per user and release decade, the ten genres watched most often."""
    d = FilmData(spark, root)
    top = rankings.top_counts(activity.decade_genre_counts(d.stg_watched, d.catalog), "genre_name", 10,
                              ["user_id", "decade"])
    return top.select("user_id", "decade", decade_label("decade").alias("decade_label"), "rank", "genre_name", "n")


def watch_streaks(spark: SparkSession, root: str) -> DataFrame:
    return activity.watch_streaks(FilmData(spark, root).stg_watched)


def rewatch_films(spark: SparkSession, root: str) -> DataFrame:
    return activity.rewatch_films(FilmData(spark, root).stg_watched)


def top_above_mean(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_vs_mean(FilmData(spark, root).rating_stats_by_user, above=True)


def top_below_mean(spark: SparkSession, root: str) -> DataFrame:
    return rankings.top_vs_mean(FilmData(spark, root).rating_stats_by_user, above=False)


def watchlist_gems(spark: SparkSession, root: str) -> DataFrame:
    return rankings.watchlist_gems(FilmData(spark, root).mart_watchlist)


def exclude_watched_gems(spark: SparkSession, root: str) -> DataFrame:
    """The best community-rated watchlist films that the user has not watched yet."""
    d = FilmData(spark, root)
    return rankings.watchlist_gems(d.mart_watchlist, watched=d.stg_watched)


def one_profile_rankings(spark: SparkSession, root: str) -> DataFrame:
    """People, ratings far from the mean and watchlist gems with all users taken as one profile."""
    d = FilmData(spark, root)
    watched, ratings, watchlist = (rankings.as_one_profile(rows) for rows in (d.stg_watched, d.stg_ratings, d.stg_watchlist))
    return rankings.one_profile_rankings(d.mart_movie_crew, d.mart_movie_cast, rankings.user_films(watched, ratings, watchlist),
                                         ratings, mart_rating_stats(d.stg_ratings), d.mart_watchlist)


def dashboard_panels(d: FilmData, user_id: int | None = None, year: int | None = None,
                     folder: str | None = None) -> dict[str, DataFrame]:
    """Every dashboard panel for one user (or all users) and one calendar year
    (or all years), computed from one set of year-filtered staging plans.

    The year filter is a date range on the staged rows; the film mart, the
    rating comparison mean and the people rankings stay all-time, as on the
    dashboard.  Ten panels read the users' watched films with their catalog facts;
    with a `folder` these are joined once and stored there.
    """
    sel = (lambda df: df) if user_id is None else (lambda df: df.filter(df["user_id"] == user_id))
    watched = year_filter(sel(d.stg_watched), "watch_date", year)
    ratings = year_filter(sel(d.stg_ratings), "rating_date", year)
    diary = year_filter(sel(d.stg_diary), "diary_date", year)
    likes = year_filter(sel(d.stg_likes), "like_date", year)
    users = sel(d.users)
    films = activity.film_profile(watched, d.catalog, d.film_rating_agg)
    if folder is not None:
        films.write.parquet(f"{folder}/watched_films")
        films = d.spark.read.parquet(f"{folder}/watched_films")
    facts = films.filter("in_catalog")
    wm = activity.per_watch(facts)
    stats = rating_stats_year(sel(d.rating_stats_by_user), year)
    return {
        "kpi_by_user": kpis.kpi_table(films, likes, ratings, diary, users),
        "weekly_activity": activity.weekly_activity(watched),
        "weekday_activity": activity.weekday_activity(watched),
        "decade_stats": activity.decade_stats(facts),
        "release_year_counts": activity.release_year_counts(facts),
        "user_vs_community": activity.user_vs_community(wm),
        "popularity_vs_rating": activity.popularity_vs_rating(wm),
        "runtime_histogram": activity.runtime_histogram(facts),
        "mean_runtime": activity.mean_runtime(facts),
        "top_genres": rankings.top_counts(activity.listed_counts(facts, "genres", "genre_name"), "genre_name", 10),
        "top_languages": rankings.top_counts(activity.language_counts(facts), "original_language", 10),
        "top_origins": rankings.top_counts(activity.origin_counts(facts), "country_code", 10),
        "country_counts": activity.listed_counts(facts, "countries", "country_name"),
        "top_directors": rankings.top_people(d.mart_movie_crew, sel(_films(d)), sel(d.stg_ratings), 25),
        "top_cast": rankings.top_people(d.mart_movie_cast, sel(_films(d)), sel(d.stg_ratings), 50),
        "top_above_mean": rankings.top_vs_mean(stats, above=True),
        "top_below_mean": rankings.top_vs_mean(stats, above=False),
        "weekly_rating": activity.weekly_rating(ratings),
        "watchlist_gems": rankings.watchlist_gems(sel(d.mart_watchlist)),
    }


def dashboard_year(spark: SparkSession, root: str, user_id: int | None = None,
                   year: int | None = None) -> DataFrame:
    """All panels of one request as one table: user, panel name and the row's other columns as JSON.

    Without a user the request covers every user; without a year, all years.  The
    panels of all users read current logs and a parsed catalog that are stored once.
    """
    folder = work_dir(spark, "dashboard") if user_id is None else None
    d = stage(spark, root, folder) if folder else FilmData(spark, root)
    out = None
    for name, df in dashboard_panels(d, user_id, year, folder).items():
        values = F.to_json(F.struct(*[c for c in df.columns if c != "user_id"]))
        part = df.select("user_id", F.lit(name).alias("panel"), values.alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def kpi_by_user_year(spark: SparkSession, root: str) -> DataFrame:
    """The six key figures per user and calendar year, each log counted in the
    year of its own date (watch, like, rating, diary entry); undated rows drop.

    One grouped pass per log with (user_id, year) keys instead of one request
    per user and year.
    """
    d = FilmData(spark, root)
    by = ["user_id", "year"]

    def dated(df: DataFrame, col: str) -> DataFrame:
        return df.withColumn("year", F.year(col)).filter(F.col("year").isNotNull())

    watched, likes = dated(d.stg_watched, "watch_date"), dated(d.stg_likes, "like_date")
    ratings, diary = dated(d.stg_ratings, "rating_date"), dated(d.stg_diary, "diary_date")
    grid = watched.select(*by).unionByName(likes.select(*by)).unionByName(ratings.select(*by)) \
        .unionByName(diary.select(*by)).distinct()
    return kpis.kpi_table(activity.viewed_films(watched, d.catalog, by), likes, ratings, diary, grid, by)
