"""The film catalog: metadata documents parsed into typed columns and bridges.

The cache may hold a film key several times (re-fetches).  For each key the
latest fetch is kept with one `max(struct(...))` aggregate, which combines on
the map side, so re-fetches are dropped before the shuffle.  Spark sorts the rows
of each task by film key for it, since the documents are text.  The kept
document is parsed once by `from_json` with a declared schema; Catalyst prunes
the JSON fields a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import is_json_object, parse_date, round_to_int
from filmlake.schemas import DOCUMENT_SCHEMA

STG_CATALOG_COLUMNS = [
    "movie_title", "release_year", "source_id", "title", "runtime_minutes", "release_date",
    "vote_average", "vote_count", "popularity", "original_language", "origin_countries",
    "overview", "poster_path", "backdrop_path", "genres",
]
# Struct arrays kept next to the typed columns for the bridge tables.
CATALOG_ARRAY_COLUMNS = ["production_countries", "spoken_languages", "cast", "crew"]


def parse_document(json_col: str = "json_data"):
    return F.from_json(F.col(json_col), DOCUMENT_SCHEMA)


def kept_documents(film_docs: DataFrame) -> DataFrame:
    """One row per film key (film_name, film_year; null years are one key): the
    latest fetch, ties broken by greater source_id, then greater json_data."""
    latest = F.max(F.struct("fetched_at", "source_id", "json_data")).alias("kept")
    return (film_docs.groupBy("film_name", "film_year").agg(latest)
            .select(F.col("film_name").alias("movie_title"),
                    F.col("film_year").alias("release_year"),
                    F.col("kept.source_id").alias("source_id"),
                    F.col("kept.json_data").alias("json_data")))


def typed_document_columns(doc) -> list:
    """Typed scalar and array columns of a parsed document struct."""
    return [
        doc["title"].alias("title"),
        round_to_int(doc["runtime"]).alias("runtime_minutes"),
        parse_date(doc["release_date"]).alias("release_date"),
        doc["vote_average"].alias("vote_average"),
        round_to_int(doc["vote_count"]).alias("vote_count"),
        doc["popularity"].alias("popularity"),
        doc["original_language"].alias("original_language"),
        doc["origin_country"].alias("origin_countries"),
        doc["overview"].alias("overview"),
        doc["poster_path"].alias("poster_path"),
        doc["backdrop_path"].alias("backdrop_path"),
        F.transform(doc["genres"], lambda g: g["name"]).alias("genres"),
    ]


def parsed_catalog(film_docs: DataFrame) -> DataFrame:
    """Typed catalog, one row per film key, plus the struct arrays the bridge
    tables need (production countries, spoken languages, cast, crew)."""
    doc = F.col("doc")
    return (kept_documents(film_docs)
            .select("movie_title", "release_year", "source_id", parse_document().alias("doc"))
            .select("movie_title", "release_year", "source_id", *typed_document_columns(doc),
                    doc["production_countries"].alias("production_countries"),
                    doc["spoken_languages"].alias("spoken_languages"),
                    doc["credits"]["cast"].alias("cast"),
                    doc["credits"]["crew"].alias("crew")))


def stg_catalog(catalog: DataFrame) -> DataFrame:
    """The typed catalog columns of a parsed catalog."""
    return catalog.select(*STG_CATALOG_COLUMNS)


def audit_catalog(film_docs: DataFrame) -> DataFrame:
    """Film keys whose kept document probably describes another film.

    Three signs count: neither of the document's titles is the film's title,
    the release year is another one, or several film keys share the document.
    """
    def same(title):
        return F.coalesce(F.lower(F.trim(title)) == F.lower(F.trim("movie_title")), F.lit(False))

    doc = F.col("doc")
    kept = kept_documents(film_docs).select("movie_title", "release_year", "source_id", parse_document().alias("doc"))
    checked = kept.select(
        "movie_title", "release_year", "source_id", doc["title"].alias("doc_title"),
        (~(same(doc["title"]) | same(doc["original_title"]))).alias("title_differs"),
        (F.year(parse_date(doc["release_date"])) - F.col("release_year")).alias("year_gap"))
    # The kept document's id follows from narrow columns; only a tie between two of its texts needs them.
    latest = F.max(F.struct("fetched_at", "source_id"))["source_id"].alias("source_id")
    uses = film_docs.groupBy("film_name", "film_year").agg(latest).groupBy("source_id").agg(F.count(F.lit(1)).alias("n_keys"))
    return (checked.join(uses, "source_id")
            .filter(F.col("title_differs") | (F.coalesce("year_gap", F.lit(0)) != 0) | (F.col("n_keys") > 1))
            .select("movie_title", "release_year", "source_id", "doc_title", "title_differs", "year_gap", "n_keys"))


# Bridge tables: one row per array element; absent, null or empty arrays give none.

def movie_genres(catalog: DataFrame) -> DataFrame:
    return catalog.select("movie_title", "release_year", F.explode("genres").alias("genre_name"))


def movie_countries(catalog: DataFrame) -> DataFrame:
    return (catalog.select("movie_title", "release_year", F.explode("production_countries").alias("c"))
            .select("movie_title", "release_year", F.col("c.name").alias("country_name"),
                    F.col("c.iso_3166_1").alias("country_code")))


def movie_origin(catalog: DataFrame) -> DataFrame:
    return catalog.select("movie_title", "release_year", F.explode("origin_countries").alias("country_code"))


def movie_crew(catalog: DataFrame, job: str = "Director") -> DataFrame:
    """Crew members with exactly this job; the filter runs on the array before the
    explode so that only matching elements are generated."""
    picked = F.filter("crew", lambda m: m["job"] == F.lit(job))
    return (catalog.select("movie_title", "release_year", F.explode(picked).alias("m"))
            .select("movie_title", "release_year", F.col("m.name").alias("name"),
                    F.col("m.job").alias("job"), F.col("m.department").alias("department")))


def movie_cast(catalog: DataFrame, top: int = 10) -> DataFrame:
    """Cast members billed in the first `top` places; entries without an order drop."""
    picked = F.filter("cast", lambda m: m["order"] < F.lit(top))
    return (catalog.select("movie_title", "release_year", F.explode(picked).alias("m"))
            .select("movie_title", "release_year", F.col("m.name").alias("name"),
                    F.col("m.character").alias("character"),
                    F.col("m.order").cast("int").alias("cast_order")))


def movie_languages(catalog: DataFrame) -> DataFrame:
    return (catalog.select("movie_title", "release_year", F.explode("spoken_languages").alias("l"))
            .select("movie_title", "release_year", F.col("l.name").alias("language_name")))


# Per-document reads over every cache row (repeated rows kept).

def scan_metadata(film_docs: DataFrame) -> DataFrame:
    return film_docs.select(F.col("film_name").alias("movie_title"),
                            F.col("film_year").alias("release_year"), "source_id", "fetched_at",
                            is_json_object("json_data").alias("json_valid"))


def json_scalar(film_docs: DataFrame) -> DataFrame:
    doc = parse_document()
    first_director = F.get(F.filter(doc["credits"]["crew"], lambda m: m["job"] == F.lit("Director")), 0)
    return film_docs.select("source_id", doc["id"].alias("doc_id"), doc["title"].alias("doc_title"),
                            doc["original_language"].alias("original_language"),
                            first_director["name"].alias("director"))


def json_origin_array(film_docs: DataFrame) -> DataFrame:
    doc = parse_document()
    return (film_docs.select(F.col("film_name").alias("movie_title"),
                             F.col("film_year").alias("release_year"), "source_id",
                             doc["origin_country"].alias("origin_countries"))
            .withColumn("n_origin", F.when(F.col("origin_countries").isNotNull(),
                                           F.size("origin_countries"))))


def json_object_arrays(film_docs: DataFrame) -> DataFrame:
    doc = parse_document()

    def n(arr):
        return F.when(arr.isNotNull(), F.size(arr))

    return film_docs.select(
        F.col("film_name").alias("movie_title"), F.col("film_year").alias("release_year"), "source_id",
        n(doc["genres"]).alias("n_genres"), n(doc["production_countries"]).alias("n_countries"),
        n(doc["spoken_languages"]).alias("n_languages"), n(doc["credits"]["cast"]).alias("n_cast"),
        n(doc["credits"]["crew"]).alias("n_crew"))
