"""Shared derivations for the jobs of one request over one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators import activity, catalog, current, marts, picker, staging
from filmlake.schemas import (DIARY_CSV, LIKES_CSV, LOG_TABLES, RATINGS_CSV, WATCHED_CSV,
                              WATCHLIST_CSV)
from filmlake.sources.tables import read_table


class FilmData:
    """Lazily derived DataFrames over the tables stored in `root`.

    Each property is a lazy plan; nothing is computed until an action runs.
    `catalog` and the current rows per export file may be replaced by stored
    tables (see the build job).
    """

    def __init__(self, spark: SparkSession, root: str, parsed_catalog: DataFrame | None = None,
                 current_logs: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._catalog = parsed_catalog
        self._current = current_logs or {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def exports(self) -> DataFrame:
        return self.table("exports")

    @cached_property
    def users(self) -> DataFrame:
        return self.exports.select("user_id").distinct()

    @cached_property
    def film_docs(self) -> DataFrame:
        return self.table("film_docs")

    @cached_property
    def latest(self) -> DataFrame:
        return current.latest_exports(self.exports)

    def current(self, file: str) -> DataFrame:
        if file in self._current:
            return self._current[file]
        return current.current_rows(self.table(LOG_TABLES[file]), self.latest, file)

    @cached_property
    def stg_watched(self) -> DataFrame:
        return staging.stg_watched(self.current(WATCHED_CSV))

    @cached_property
    def stg_ratings(self) -> DataFrame:
        return staging.stg_ratings(self.current(RATINGS_CSV))

    @cached_property
    def stg_diary(self) -> DataFrame:
        return staging.stg_diary(self.current(DIARY_CSV))

    @cached_property
    def stg_likes(self) -> DataFrame:
        return staging.stg_likes(self.current(LIKES_CSV))

    @cached_property
    def stg_watchlist(self) -> DataFrame:
        return staging.stg_watchlist(self.current(WATCHLIST_CSV))

    @property
    def catalog(self) -> DataFrame:
        """Parsed catalog: typed columns plus struct arrays for the bridges."""
        if self._catalog is None:
            self._catalog = catalog.parsed_catalog(self.film_docs)
        return self._catalog

    @cached_property
    def stg_catalog(self) -> DataFrame:
        return catalog.stg_catalog(self.catalog)

    @cached_property
    def film_rating_agg(self) -> DataFrame:
        return marts.film_rating_agg(self.stg_ratings, by=["user_id"])

    @cached_property
    def watched_movies(self) -> DataFrame:
        return activity.watched_movies(self.stg_watched, self.catalog, self.film_rating_agg)

    def watched_facts(self, with_rating: bool = False, extra: list[str] | None = None) -> DataFrame:
        facts = activity.WATCHED_FACTS + list(extra or [])
        return activity.watched_film_facts(self.stg_watched, self.catalog,
                                           self.film_rating_agg if with_rating else None, facts=facts)

    @cached_property
    def mart_watchlist(self) -> DataFrame:
        return marts.mart_watchlist(self.stg_watchlist, self.catalog)

    @cached_property
    def mart_movie_genres(self) -> DataFrame:
        return catalog.movie_genres(self.catalog)

    @cached_property
    def mart_movie_crew(self) -> DataFrame:
        return catalog.movie_crew(self.catalog)

    @cached_property
    def mart_movie_cast(self) -> DataFrame:
        return catalog.movie_cast(self.catalog)

    @cached_property
    def rating_stats_by_user(self) -> DataFrame:
        return marts.rating_stats_by_user(self.stg_ratings)

    def pick_candidates(self, **filters) -> DataFrame:
        return picker.pick_candidates(self.mart_watchlist, self.mart_movie_genres, self.mart_movie_crew,
                                      self.mart_movie_cast, **filters)
