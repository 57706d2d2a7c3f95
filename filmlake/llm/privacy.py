"""Finding and sanitising personal data.

Two kinds of spans are found in every text:

* identifiers: email addresses, IP addresses, payment cards and phone numbers,
  by pattern and check digit;
* terms that give an identifier away.  The corpus tells how much: for an
  identifier ``e`` and a term ``t`` seen near it, the pointwise mutual
  information PMI(e, t) is compared with the information of the identifier,
  IC(e) = -log p(e).  Their ratio is 1 when the term occurs nowhere else and
  falls to 0 when it says nothing.  Terms at or above `DISCLOSED` are
  generalised, those at or above `REMOVED` are removed.

The share p(e | t) behind the ratio is smoothed: `PRIOR_TEXTS` texts in which the
term says nothing are added to those observed.  Identifiers found in a single
text are thus judged too, with less certainty than those found in many.  Exact
copies of a text count once in every figure, so they add no certainty.

A term that gives any identifier away is marked in every text that holds it,
also in those without an identifier.

Only DataFrame functions are used.

Defined results: a null text is empty and has no spans; repeated rows with one
`doc_id` each get their own row; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import bind, indexes, matches, texts
from filmlake.session import work_dir

# Runs are consumed whole (`++`), and a search starts only where a run does or
# the last match ended, so the time on long runs of such characters is linear.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Terms are runs of anything but ASCII punctuation, white space and controls.
BREAK = r"[\x00-/:-@\[-`{-\x7F]+"
TERM = r"[^\x00-/:-@\[-`{-\x7F]+"

KINDS = ["email", "ip", "card", "phone"]

CONTEXT_CHARS = 80
MIN_TERM_CHARS = 4
PRIOR_TEXTS = 2
DISCLOSED = 0.8
REMOVED = 0.95
# A term is common when more than one text in so many holds it.
COMMON_ONE_IN = 1000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(indexes(F.length(digits)), F.lit(0), add) % 10 == 0


def _is_ip(value: Column) -> Column:
    def part(p: Column) -> Column:
        significant = F.regexp_replace(p, "^0+", "")
        return (F.length(significant) <= 3) & (F.coalesce(significant.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(value, r"\."), part)


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)


def identifiers(text: Column) -> Column:
    """Spans (kind, start, end, value) of personal identifiers, by kind and place."""
    def spans(kind: str, pattern: str, hint: Column, check) -> Column:
        found = F.filter(matches(text, pattern), lambda m: check(m["value"]))
        typed = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                      m["end"].alias("end"), m["value"].alias("value")))
        none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
        return F.when(hint, typed).otherwise(none)

    return F.concat(
        spans("email", EMAIL, text.contains("@"), lambda v: F.lit(True)),
        spans("ip", IP, text.rlike(r"[0-9]\.[0-9]"), _is_ip),
        spans("card", CARD, text.rlike(r"[0-9][\x20-]?[0-9]"), _is_card),
        spans("phone", PHONE, text.contains("+"), lambda v: F.length(_digits(v)).between(8, 15)))


def _terms(text: Column) -> Column:
    """The different lower-case terms of a text that are long enough to be judged."""
    return F.filter(F.array_distinct(F.split(F.lower(text), BREAK)), lambda term: F.length(term) >= MIN_TERM_CHARS)


def _around(text: Column, mention: Column) -> Column:
    """The whole terms within `CONTEXT_CHARS` of a mention, as text."""
    start, end = mention["start"], mention["end"]
    before = F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(1)), F.least(start, F.lit(CONTEXT_CHARS + 1)))
    after = F.substring(text, end + 1, F.lit(CONTEXT_CHARS + 1))
    return F.concat_ws(
        " ", F.when(start > CONTEXT_CHARS, F.regexp_replace(before, f"^{TERM}", "")).otherwise(before),
        F.when(F.length(after) > CONTEXT_CHARS, F.regexp_replace(after, f"{TERM}$", "")).otherwise(after))


def find_identifiers(documents: DataFrame) -> DataFrame:
    """`text` and `identifiers` of the documents that hold any, written to the shared work folder."""
    spark = documents.sparkSession
    path = work_dir(spark, "identifiers")
    (texts(documents).select("text", identifiers(F.col("text")).alias("identifiers"))
     .filter(F.size("identifiers") > 0).write.parquet(path))
    return spark.read.parquet(path)


def count_terms(documents: DataFrame) -> DataFrame:
    """Every `term` with `term_docs`, the number of different texts that hold it.

    The counts are written to the shared work folder, so the corpus is counted once.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "terms")
    (texts(documents).withColumn("copy", F.xxhash64("text")).dropDuplicates(["copy"])
     .select(F.explode(_terms(F.col("text"))).alias("term"))
     .groupBy("term").agg(F.count("*").alias("term_docs")).write.parquet(path))
    return spark.read.parquet(path)


def disclosing_terms(documents: DataFrame, counted: DataFrame) -> DataFrame:
    """Every revealing `term` with its `disclosure`: the largest share of an identifier's information it gives away.

    The rows are written to the shared work folder.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "disclosing")
    mention = F.col("mention")
    near = (find_identifiers(documents)
            .select("text", F.xxhash64("text").alias("copy"), F.explode("identifiers").alias("mention"))
            .select("copy", F.xxhash64(mention["kind"], F.lower(mention["value"])).alias("entity"),
                    _terms(_around(F.col("text"), mention)).alias("terms")))
    per_entity = near.groupBy("entity").agg(F.count_distinct("copy").alias("entity_docs"))
    total = texts(documents).agg(F.count_distinct(F.xxhash64("text")).alias("n_docs"))
    pairs = (near.select("copy", "entity", F.explode("terms").alias("term"))
             .groupBy("entity", "term").agg(F.count_distinct("copy").alias("pair_docs"))
             .join(per_entity, "entity").join(counted, "term").join(F.broadcast(total)))
    likely = F.col("entity_docs") / F.col("n_docs")
    given = (F.col("pair_docs") + PRIOR_TEXTS * likely) / (F.col("term_docs") + PRIOR_TEXTS)
    disclosure = F.when(likely < 0.5, 1 - F.log(given) / F.log(likely)).otherwise(0.0)
    (pairs.withColumn("disclosure", disclosure).filter(F.col("disclosure") >= DISCLOSED)
     .groupBy("term").agg(F.max("disclosure").alias("disclosure")).write.parquet(path))
    return spark.read.parquet(path)


def revealed_terms(documents: DataFrame) -> DataFrame:
    """Per document that holds revealing terms (`held_in`) their `shares`, a map from term to disclosure.

    Common terms that reveal nothing make up most of every text.  They are few,
    so they are sorted out before terms are shuffled.
    """
    counted = count_terms(documents)
    revealing = disclosing_terms(documents, counted)
    n_docs = documents.count()
    common = (counted.filter(F.col("term_docs") * COMMON_ONE_IN > n_docs).select("term")
              .join(revealing, "term", "left_anti"))
    return (texts(documents).select("doc_id", F.explode(_terms(F.col("text"))).alias("term"))
            .join(F.broadcast(common), "term", "left_anti").join(revealing, "term")
            .groupBy(F.col("doc_id").alias("held_in"))
            .agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("shares")))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document its `text`, its `identifiers` and the `revealing` spans of terms that give one away."""
    every = texts(documents).withColumn("identifiers", identifiers(F.col("text")))
    revealed = revealed_terms(documents)

    def apart(m: Column) -> Column:
        return ~F.exists("identifiers", lambda i: (i["start"] < m["end"]) & (m["start"] < i["end"]))

    spans = F.transform(
        F.filter(matches(F.col("text"), TERM), lambda m: F.map_contains_key("shares", F.lower(m["value"])) & apart(m)),
        lambda m: F.struct(F.when(F.element_at("shares", F.lower(m["value"])) >= REMOVED, "removed")
                           .otherwise("generalised").alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                           m["value"].alias("value")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return (every.join(revealed, F.col("doc_id").eqNullSafe(F.col("held_in")), "left")
            .select("doc_id", "text", "identifiers", F.when(F.col("shares").isNotNull(), spans).otherwise(none)
                    .alias("revealing")))


def sanitise(found: DataFrame) -> DataFrame:
    """`doc_id` and `clean_text` of the documents that hold personal data; all others stay as they are.

    Identifiers and generalised terms become a label, removed terms go.
    Where spans overlap, the one that starts first wins and the rest of the
    other is dropped with it.
    """
    spans = F.array_sort(F.transform(F.concat("identifiers", "revealing"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", F.when(
            s["value"].rlike("^[0-9]+$"), "[NUMBER]").otherwise("[TERM]"))
        .otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("label"))))
    text = F.col("text")
    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] >= a["at"], F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), s["label"]))
        .otherwise(a["out"]).alias("out")))
    return found.filter(F.size("identifiers") + F.size("revealing") > 0).select("doc_id", bind(done, lambda d: F.concat(
        d["out"], F.substring(text, d["at"] + 1, F.length(text)))).alias("clean_text"))


def span_list(spans: Column) -> Column:
    """Spans written as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, the digest of the identifiers' spans and the list of all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in KINDS],
        F.sha2(span_list(F.col("identifiers")), 256).alias("base_sha256"),
        span_list(F.concat("identifiers", "revealing")).alias("spans"),
        F.size("revealing").cast("long").alias("n_revealing"))
