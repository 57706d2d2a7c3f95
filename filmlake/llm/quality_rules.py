"""Quality rules kept as a ledger of failure bits.

`rule_ledger` reads every text once and stores, per document, the measurements
and one bit per rule that the document fails.  A `Policy` names the rules that
reject a document and carries a version, so a new policy is applied, and the
effect of each of its rules found, from the ledger alone: no text is read again.

Only DataFrame functions are used; each row is measured on its own, so nothing
is shuffled and a very common source or text costs no more than any other row.

Defined results: a null or empty text has no words and fails `few_words`;
repeated rows each get their own ledger row; an empty table gives an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import NOT_SPACE, bind, indexes, texts, words_of
from filmlake.session import work_dir

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# A rule's place in this list is its bit in the ledger; add new rules at the end.
RULE_NAMES = ["few_words", "repeated_windows", "many_symbols", "repeated_lines", "long_words"]


def _rules() -> dict[str, Column]:
    """Each rule's name and the condition under which a document fails it."""
    n = F.col("n_words")
    return {
        "few_words": n < MIN_WORDS,
        "repeated_windows": F.col("n_repeat_words") * 100 > n * MAX_REPEATED_PERCENT,
        "many_symbols": F.col("n_symbols") * 4 > n,
        "repeated_lines": F.col("n_dup_lines") * 2 > F.col("n_lines"),
        "long_words": F.col("word_chars") > n * 40,
    }


@dataclass(frozen=True)
class Policy:
    """A versioned choice of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULE_NAMES.index(r) for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(RULE_NAMES))


def repeated_words(words: Column) -> Column:
    """Words inside a five-word window whose words occur at least twice in the text.

    Window hashes tell in linear time that a text repeats nothing, which holds
    for most; only the others have their windows sorted and compared as text.
    """
    def window_hashes(hashes: Column) -> Column:
        return F.transform(indexes(F.size(hashes) - (WINDOW - 1)),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(ws: Column) -> Column:
        windows = F.array_sort(F.transform(
            indexes(F.size(ws) - (WINDOW - 1)),
            lambda i: F.struct(F.concat_ws(" ", *[F.get(ws, i + k) for k in range(WINDOW)]).alias("w"), i.alias("at"))))
        return bind(windows, lambda s: _length_covered(F.array_sort(F.transform(
            F.filter(indexes(F.size(s)), lambda k: F.coalesce(
                F.get(s, k)["w"] == F.get(s, k - 1)["w"], F.lit(False)) | F.coalesce(
                F.get(s, k)["w"] == F.get(s, k + 1)["w"], F.lit(False))),
            lambda k: F.get(s, k)["at"]))))

    repeats = bind(F.transform(words, lambda w: F.xxhash64(w)),
                   lambda h: bind(window_hashes(h), lambda g: F.size(F.array_distinct(g)) < F.size(g)))
    return F.when(repeats, covered(words)).otherwise(F.lit(0)).cast("long")


def _length_covered(starts: Column) -> Column:
    """Places covered by windows that begin at the sorted `starts`."""
    end = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct((a["n"] + at + WINDOW - F.greatest(a["end"], at)).alias("n"),
                               (at + WINDOW).alias("end")))
    return end["n"]


def measure(documents: DataFrame) -> DataFrame:
    """One row per document with the figures that the rules judge."""
    split = texts(documents).select(
        "doc_id", "text", words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measurements and `failures`, one bit per failed rule in the order of `RULE_NAMES`."""
    rules = _rules()
    bits = sum((F.when(rules[name], F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(RULE_NAMES)), F.lit(0))
    return measure(documents).withColumn("failures", bits.cast("long"))


def stored_ledger(documents: DataFrame) -> DataFrame:
    """The ledger written to the shared work folder, for filters and several policies.

    A filter on a ledger that is not stored would be moved below its measurements
    and repeat them.
    """
    path = work_dir(documents.sparkSession, "rule-ledger")
    rule_ledger(documents).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those rejected by it alone.

    The ledger is first summed by bit pattern, so the rest handles at most one
    row per combination of rules.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failures")).count()
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULE_NAMES.index(r)).alias("bit"))
                               for r in policy.rules]))
    return (patterns.select("failures", "count", rule.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"))
            .withColumn("policy", F.lit(policy.version)))


def judge(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with the base verdict and that of `policy`."""
    return (rule_ledger(documents)
            .withColumn("base_failed", ~passes(BASE))
            .withColumn("kept", passes(BASE) & passes(policy))
            .withColumn("policy", F.lit(policy.version)))
