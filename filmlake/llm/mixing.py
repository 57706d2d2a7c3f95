"""Mix sources to target weights that change over the course of training.

Every source has a weight and a tilt.  The weight sets how many words the whole
mix takes from it; the tilt says whether they come early or late: the source's
share of the mix starts at `1 - tilt` times its mean and ends at `1 + tilt`
times.  No source is read more than `most_passes` times; what it cannot give is
shared among the others by weight.

The words that a source owes by a moment of the training are the integral of
its weight schedule.  Inverting that integral gives the moment at which each
document, in a shuffled order of its source, is due.  `training_order` sorts
all passes of all documents by that moment.

Only DataFrame functions are used.  A source may hold most rows: running totals
are taken within hash slices of a source, joined by one total per slice.

Defined results: a null or empty text has no words, is never taken and has no
position; a null source is a source of its own; repeated rows are separate
documents; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.documents import NOT_SPACE
from filmlake.operators.keys import join_nullsafe
from filmlake.operators.ordering import numbered
from filmlake.session import work_dir

SLICES = 4096


@dataclass(frozen=True)
class Curriculum:
    """Weights and tilts dealt to the sources in order of their names, over and over; null comes last."""

    weights: tuple[float, ...] = (5, 2, 1)
    tilts: tuple[float, ...] = (-0.5, 0.0, 0.5)
    most_passes: int = 3
    seed: int = 0


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _dealt(values: tuple[float, ...], place: Column) -> Column:
    return F.get(F.array(*[F.lit(float(v)) for v in values]), F.pmod(place - 1, F.lit(len(values))).cast("int"))


def source_targets(sizes: DataFrame, plan: Curriculum) -> DataFrame:
    """`source_size`, `tilt` and `target`, the words to take, of each `source` in `sizes`.

    The level is the number of words per unit of weight.  It rises until the
    sources that are not yet exhausted take up what the others cannot give.
    """
    place = F.col("place")
    sources = _stored(
        numbered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), [F.asc_nulls_last("source")])
        .select("source", "source_size", _dealt(plan.weights, place).alias("weight"), _dealt(plan.tilts, place).alias("tilt")),
        "sources")
    most = F.col("source_size") * plan.most_passes
    level, n_spent = 0.0, -1
    while True:
        spent = most < level * F.col("weight")
        n, total, given, weight = sources.agg(
            F.count_if(spent), F.sum("source_size"), F.sum(F.when(spent, most).otherwise(0)),
            F.sum(F.when(spent, 0.0).otherwise(F.col("weight")))).first()
        if n == n_spent or not weight:
            break
        level, n_spent = (total - given) / weight, n
    return sources.select("source", "source_size", "tilt", F.least(most.cast("double"), level * F.col("weight")).alias("target"))


def moment(share: Column, tilt: Column) -> Column:
    """When a source has given this share of its words: the inverse of its integrated schedule.

    With density 1 - tilt + 2 * tilt * t, the share given by moment t is
    (1 - tilt) * t + tilt * t * t.
    """
    early = 1 - tilt
    return F.when(share > 0, 2 * share / (early + F.sqrt(early * early + 4 * tilt * share))).otherwise(0.0)


def schedule(documents: DataFrame, plan: Curriculum = Curriculum()) -> DataFrame:
    """What the mix takes of every document, and when.

    Returns `doc_id`, `source`, `size` (its words), `source_size`, `target` (the
    words to take from its source), `taken` and `passes`: structs of the words
    read in each pass and the `position` in the training, from 0 to 1.  The last
    pass over a source ends where its target is met, if need be inside a document.
    """
    sized = _stored(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(NOT_SPACE + "+")), F.lit(0)).cast("long").alias("size"))
        .withColumn("turn", F.xxhash64(F.lit(plan.seed), "doc_id"))
        .withColumn("slice", F.pmod("turn", F.lit(SLICES)).cast("int")), "sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    targets = source_targets(slices, plan)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select("source", "slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    facts = join_nullsafe(before, targets, ["source"])

    in_slice = Window.partitionBy("source", "slice").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("start", F.sum("size").over(in_slice) - F.col("size"))
    start, size = F.col("before") + F.col("start"), F.col("size")

    def read(number: Column) -> Column:
        given = number * F.col("source_size") + start
        words = F.least(size, F.round("target").cast("long") - given)
        share = F.when(words > 0, F.least(given / F.col("target"), F.lit(1.0)))
        return F.struct(words.alias("words"), moment(share, F.col("tilt")).alias("position"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(plan.most_passes - 1)), read), lambda p: p["words"] > 0)
    return (join_nullsafe(placed, facts, ["source", "slice"])
            .select("doc_id", "source", "size", "source_size", "target", passes.alias("passes"))
            .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p["words"])))


def by_position(rows: DataFrame) -> DataFrame:
    """Rows in the order of their `position`, dealt to partitions by range; those without one come last."""
    order = [F.asc_nulls_last("position"), F.asc_nulls_last("doc_id")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def training_order(scheduled: DataFrame) -> DataFrame:
    """One row per pass over a document, `doc_id`, `source`, `words` and `position`, in the order of training."""
    return by_position(scheduled.select("doc_id", "source", F.inline("passes")))
