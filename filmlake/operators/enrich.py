"""Catalog enrichment: which films are wanted, which are missing from the cache,
how a missing film is matched to a metadata document, and appending matches.

Matching is one equi-join on the title and a min-aggregate per film for the
first hit; no candidate list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import parse_date
from filmlake.operators.catalog import parse_document
from filmlake.operators.keys import join_nullsafe
from filmlake.schemas import FILM_KEY

EXACT, TITLE_ONLY, NONE = "exact", "title_only", "none"


def unique_films(*staged: DataFrame) -> DataFrame:
    """Distinct film keys (null year is a value) over staged log tables; rows
    without a title drop.  Each input is de-duplicated before the union so the
    shuffle carries distinct keys only."""
    parts = [s.select(*FILM_KEY).filter(F.col("movie_title").isNotNull()).distinct() for s in staged]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cache_keys(cache: DataFrame) -> DataFrame:
    return cache.select(F.col("film_name").alias("movie_title"), F.col("film_year").alias("release_year"))


def missing_films(films: DataFrame, cache: DataFrame) -> DataFrame:
    """Films with no cache row of the same title and year (null years equal)."""
    return join_nullsafe(films, cache_keys(cache).distinct(), FILM_KEY, "left_anti")


def documents(docs: DataFrame) -> DataFrame:
    """One document per source id (latest fetch, ties: greater json_data) with its
    title, release year and popularity."""
    kept = (docs.groupBy("source_id").agg(F.max(F.struct("fetched_at", "json_data")).alias("k"))
            .select("source_id", F.col("k.json_data").alias("json_data")))
    doc = parse_document()
    return kept.select("source_id", "json_data", doc["title"].alias("doc_title"),
                       F.year(parse_date(doc["release_date"])).alias("doc_year"),
                       doc["popularity"].alias("doc_popularity"))


def lookup_with_fallback(films: DataFrame, docs: DataFrame) -> DataFrame:
    """Match each film to a document: title and year first; failing that (or
    without a year) title only; no hit gives match_kind 'none'.

    Exact hits are a subset of the title hits, so one join on the title and one
    min-aggregate per film give both rules: the ordering puts same-year hits
    first, then higher popularity (unknown last), then the smaller source id.
    """
    d = documents(docs).select("source_id", "doc_title", "doc_year", "doc_popularity")
    hits = films.join(d, films["movie_title"] == d["doc_title"], "left")
    same_year = F.coalesce(F.col("release_year") == F.col("doc_year"), F.lit(False))
    rank = F.struct((~same_year).alias("fallback"), F.col("doc_popularity").isNull().alias("no_pop"),
                    (-F.col("doc_popularity")).alias("neg_pop"), F.col("source_id").alias("source_id"))
    best = hits.groupBy(*FILM_KEY).agg(
        F.min(F.when(F.col("source_id").isNotNull(), rank)).alias("b"))
    kind = (F.when(F.col("b").isNull(), F.lit(NONE))
            .when(~F.col("b.fallback"), F.lit(EXACT)).otherwise(F.lit(TITLE_ONLY)))
    return best.select(*FILM_KEY, F.col("b.source_id").alias("source_id"), kind.alias("match_kind"))


def matched_cache_rows(matches: DataFrame, docs: DataFrame) -> DataFrame:
    """Cache rows for matched films: the wanted key, the chosen document and the
    fetch time of this run."""
    d = documents(docs).select("source_id", "json_data")
    return (matches.filter(F.col("source_id").isNotNull()).join(d, "source_id", "inner")
            .select(F.col("movie_title").alias("film_name"), F.col("release_year").alias("film_year"),
                    "source_id", "json_data", F.current_timestamp().alias("fetched_at")))


def first_fetch_per_key(batch: DataFrame) -> DataFrame:
    """Per film key of a fetch batch the earliest fetch (ties: smallest source id,
    then smallest json_data)."""
    first = F.min(F.struct("fetched_at", "source_id", "json_data")).alias("f")
    return (batch.groupBy("film_name", "film_year").agg(first)
            .select("film_name", "film_year", "f.source_id", "f.json_data", "f.fetched_at"))


def rows_to_append(cache: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose key the cache does not hold yet (null years equal)."""
    fresh = first_fetch_per_key(batch)
    held = cache.select("film_name", "film_year").distinct()
    return join_nullsafe(fresh, held, ["film_name", "film_year"], "left_anti") \
        .select("film_name", "film_year", "source_id", "json_data", "fetched_at")
