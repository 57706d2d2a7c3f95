"""Jobs over the metadata cache: parsed catalog, document reads, bridges, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions import labels
from filmlake.functions.parsing import parse_date
from filmlake.operators import catalog, marts, picker
from filmlake.plans.context import FilmData
from filmlake.schemas import FILM_KEY
from filmlake.session import work_dir
from filmlake.sources import marts as mart_store


def _stored(spark: SparkSession, name: str, mart: DataFrame, out_dir: str | None) -> DataFrame:
    """Write one mart (by default into a new folder under the checkpoint root) and read it back."""
    out_dir = out_dir or work_dir(spark, "marts")
    mart_store.write_marts(spark, {name: mart}, out_dir)
    return mart_store.read_mart(spark, out_dir, name)


def stg_catalog(spark: SparkSession, root: str) -> DataFrame:
    return FilmData(spark, root).stg_catalog


def audit_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Cached films whose metadata document probably describes another film."""
    return catalog.audit_catalog(FilmData(spark, root).film_docs)


def scan_metadata(spark: SparkSession, root: str) -> DataFrame:
    return catalog.scan_metadata(FilmData(spark, root).film_docs)


def json_scalar(spark: SparkSession, root: str) -> DataFrame:
    return catalog.json_scalar(FilmData(spark, root).film_docs)


def json_origin_array(spark: SparkSession, root: str) -> DataFrame:
    return catalog.json_origin_array(FilmData(spark, root).film_docs)


def json_object_arrays(spark: SparkSession, root: str) -> DataFrame:
    return catalog.json_object_arrays(FilmData(spark, root).film_docs)


def parse_date_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Distinct document release-date texts and the date they parse to."""
    doc = catalog.parse_document()
    raw = FilmData(spark, root).film_docs.select(doc["release_date"].alias("raw")).distinct()
    return raw.select("raw", parse_date("raw").alias("parsed_date"))


def mart_movies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    d = FilmData(spark, root)
    return _stored(spark, "mart_movies", marts.mart_movies(d.catalog, d.stg_ratings), out_dir)


def mart_watchlist(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, "mart_watchlist", FilmData(spark, root).mart_watchlist, out_dir)


def mart_rating_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, "mart_rating_stats", marts.mart_rating_stats(FilmData(spark, root).stg_ratings), out_dir)


def rating_stats_by_user(spark: SparkSession, root: str) -> DataFrame:
    return FilmData(spark, root).rating_stats_by_user


def rating_stats_year(spark: SparkSession, root: str, year: int | None = 2024) -> DataFrame:
    return marts.rating_stats_year(FilmData(spark, root).rating_stats_by_user, year)


def film_rating_agg(spark: SparkSession, root: str) -> DataFrame:
    return FilmData(spark, root).film_rating_agg


def mart_movie_genres(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, "mart_movie_genres", catalog.movie_genres(FilmData(spark, root).catalog), out_dir)


def mart_movie_countries(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, "mart_movie_countries", catalog.movie_countries(FilmData(spark, root).catalog), out_dir)


def mart_movie_origin(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, "mart_movie_origin", catalog.movie_origin(FilmData(spark, root).catalog), out_dir)


def mart_movie_crew(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, "mart_movie_crew", catalog.movie_crew(FilmData(spark, root).catalog), out_dir)


def mart_movie_cast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _stored(spark, "mart_movie_cast", catalog.movie_cast(FilmData(spark, root).catalog), out_dir)


def movie_languages(spark: SparkSession, root: str) -> DataFrame:
    return catalog.movie_languages(FilmData(spark, root).catalog)


def decade_label(spark: SparkSession, root: str) -> DataFrame:
    return picker.decade_table(FilmData(spark, root).stg_catalog)


def _label(spark, root, col) -> DataFrame:
    return FilmData(spark, root).stg_catalog.select(*FILM_KEY, col)


def runtime_label(spark: SparkSession, root: str) -> DataFrame:
    return _label(spark, root, labels.runtime_label("runtime_minutes").alias("label"))


def rating_label(spark: SparkSession, root: str) -> DataFrame:
    return _label(spark, root, labels.rating_label("vote_average").alias("label"))


def poster_url(spark: SparkSession, root: str, base: str = labels.DEFAULT_POSTER_BASE) -> DataFrame:
    return _label(spark, root, labels.poster_url("poster_path", base).alias("url"))


def search_url(spark: SparkSession, root: str, base: str = labels.DEFAULT_SEARCH_BASE) -> DataFrame:
    return _label(spark, root, labels.search_url("movie_title", "release_year", base).alias("url"))


def default_text(spark: SparkSession, root: str) -> DataFrame:
    return _label(spark, root, labels.default_text("overview").alias("overview_text"))


def truncate_label(spark: SparkSession, root: str) -> DataFrame:
    titles = FilmData(spark, root).stg_watchlist.select("movie_title") \
        .filter(F.col("movie_title").isNotNull()).distinct()
    return titles.select("movie_title", labels.truncate_label("movie_title").alias("label"))
