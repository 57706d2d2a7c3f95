"""Enrichment jobs: wanted films, missing films, document matching, cache growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators import enrich
from filmlake.plans.context import FilmData
from filmlake.session import checkpoint_root, work_dir
from filmlake.sources import metadata


def _wanted(d: FilmData) -> DataFrame:
    return enrich.unique_films(d.stg_watched, d.stg_ratings, d.stg_watchlist)


def unique_films(spark: SparkSession, root: str) -> DataFrame:
    return _wanted(FilmData(spark, root))


def missing_films(spark: SparkSession, root: str) -> DataFrame:
    d = FilmData(spark, root)
    return enrich.missing_films(_wanted(d), d.film_docs)


def lookup_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Every wanted film matched against the documents of the cache."""
    d = FilmData(spark, root)
    return enrich.lookup_with_fallback(_wanted(d), d.film_docs)


def enrich_run(spark: SparkSession, wanted: DataFrame, stored: DataFrame, added: str) -> DataFrame:
    """One enrichment run: match the wanted films that the cache lacks to its documents and add the matches.

    The cache is the table `stored` and the rows that this and earlier runs wrote
    to the folder `added`; nothing stored is copied.  Returns the match of every
    film that was missing at the start of the run (materialised, so the result
    does not change once the cache has grown).  Unmatched films are not cached and
    are wanted again by the next run.
    """
    checkpoint_root(spark)
    cache = metadata.read_cache(spark, added, stored)
    matches = enrich.lookup_with_fallback(enrich.missing_films(wanted, cache), stored).checkpoint(eager=True)
    metadata.cache_append(spark, added, enrich.matched_cache_rows(matches, stored), stored)
    return matches


def enrich_catalog(spark: SparkSession, root: str, added: str | None = None) -> DataFrame:
    """Enrich the data folder's cache with its own documents; new rows go to the folder `added`
    (by default a new one under the checkpoint root)."""
    d = FilmData(spark, root)
    return enrich_run(spark, _wanted(d), d.film_docs, added or work_dir(spark, "film_cache")).select(
        "movie_title", "release_year", "source_id", "match_kind")


def cache_after_append(spark: SparkSession, added: str, batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Add a fetch batch to the cache and return its rows, stored and added."""
    metadata.cache_append(spark, added, batch, stored)
    return metadata.read_cache(spark, added, stored).select("film_name", "film_year", "source_id", "fetched_at")
