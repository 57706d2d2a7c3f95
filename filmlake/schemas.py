"""Declared schemas: export CSV files, log tables, metadata documents, marts."""

from __future__ import annotations

from pyspark.sql import types as T

# Film key used by every join between logs and the catalog.
FILM_KEY = ["movie_title", "release_year"]

# The five CSV files of an export, in their canonical order.
WATCHED_CSV = "watched.csv"
RATINGS_CSV = "ratings.csv"
DIARY_CSV = "diary.csv"
WATCHLIST_CSV = "watchlist.csv"
LIKES_CSV = "likes/films.csv"
EXPORT_FILES = [WATCHED_CSV, RATINGS_CSV, DIARY_CSV, WATCHLIST_CSV, LIKES_CSV]

# Log table holding the rows of each CSV file.
LOG_TABLES = {
    WATCHED_CSV: "watch_log",
    RATINGS_CSV: "rating_log",
    DIARY_CSV: "diary_log",
    WATCHLIST_CSV: "watchlist_log",
    LIKES_CSV: "like_log",
}


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Header names of each export CSV file (columns are matched by position and
# every column is read as text).
CSV_SCHEMAS = {
    WATCHED_CSV: _text("Date", "Name", "Year", "URI"),
    RATINGS_CSV: _text("Date", "Name", "Year", "Rating", "URI"),
    DIARY_CSV: _text("Date", "Name", "Year", "Rating", "Rewatch", "Tags",
                     "Watched Date", "Review", "Spoiler", "URI"),
    WATCHLIST_CSV: _text("Date", "Name", "Year", "URI"),
    LIKES_CSV: _text("Date", "Name", "Year", "URI"),
}

# CSV header -> log table column.
CSV_TO_LOG = {
    "Date": "entry_date", "Name": "film_name", "Year": "film_year",
    "Rating": "rating", "Rewatch": "rewatch", "Tags": "tags",
    "Watched Date": "watched_date", "Review": "review", "Spoiler": "spoiler",
    "URI": "film_uri",
}

COMMON_LOG_COLUMNS = ["user_id", "export_id", "entry_date", "film_name", "film_year"]


def log_columns(file: str) -> list[str]:
    """Column order of the log table for one export file."""
    return ["user_id", "export_id"] + [CSV_TO_LOG[f.name] for f in CSV_SCHEMAS[file].fields]


EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("export_path", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("files", T.ArrayType(T.StringType())),
])

FILM_DOCS_SCHEMA = T.StructType([
    T.StructField("film_name", T.StringType()),
    T.StructField("film_year", T.IntegerType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("json_data", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Fields read from a metadata document.  Numbers are declared double and
# rounded where an integer is wanted, so 142.5 does not turn into null.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("runtime", T.DoubleType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.DoubleType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("origin_country", T.ArrayType(T.StringType())),
    T.StructField("overview", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType())]))),
    T.StructField("production_countries", T.ArrayType(T.StructType([
        T.StructField("iso_3166_1", T.StringType()),
        T.StructField("name", T.StringType())]))),
    T.StructField("spoken_languages", T.ArrayType(T.StructType([
        T.StructField("english_name", T.StringType()),
        T.StructField("iso_639_1", T.StringType()),
        T.StructField("name", T.StringType())]))),
    T.StructField("credits", T.StructType([
        T.StructField("cast", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("character", T.StringType()),
            T.StructField("order", T.DoubleType())]))),
        T.StructField("crew", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("job", T.StringType()),
            T.StructField("department", T.StringType())]))),
    ])),
])

MART_NAMES = [
    "mart_movies", "mart_watchlist", "mart_rating_stats", "mart_movie_genres",
    "mart_movie_countries", "mart_movie_origin", "mart_movie_crew", "mart_movie_cast",
]

_S, _I, _L, _D, _DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MART_SCHEMAS = {
    "mart_movies": _struct(
        ("movie_title", _S), ("release_year", _I), ("source_id", _L), ("title", _S),
        ("runtime_minutes", _I), ("release_date", _DT), ("vote_average", _D),
        ("vote_count", _I), ("popularity", _D), ("original_language", _S),
        ("origin_countries", T.ArrayType(_S)), ("overview", _S), ("poster_path", _S),
        ("backdrop_path", _S), ("user_avg_rating", _D), ("user_max_rating", _D)),
    "mart_watchlist": _struct(
        ("user_id", _L), ("movie_title", _S), ("release_year", _I), ("vote_average", _D),
        ("vote_count", _I), ("overview", _S), ("runtime_minutes", _I), ("popularity", _D),
        ("poster_path", _S), ("backdrop_path", _S)),
    "mart_rating_stats": _struct(
        ("user_id", _L), ("movie_title", _S), ("release_year", _I), ("rating_date", _DT),
        ("rating_value", _D), ("avg_rating", _D), ("rating_diff", _D), ("comparison", _S)),
    "mart_movie_genres": _struct(("movie_title", _S), ("release_year", _I), ("genre_name", _S)),
    "mart_movie_countries": _struct(("movie_title", _S), ("release_year", _I),
                                    ("country_name", _S), ("country_code", _S)),
    "mart_movie_origin": _struct(("movie_title", _S), ("release_year", _I), ("country_code", _S)),
    "mart_movie_crew": _struct(("movie_title", _S), ("release_year", _I), ("name", _S),
                               ("job", _S), ("department", _S)),
    "mart_movie_cast": _struct(("movie_title", _S), ("release_year", _I), ("name", _S),
                               ("character", _S), ("cast_order", _I)),
}
