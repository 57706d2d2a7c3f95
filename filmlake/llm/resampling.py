"""Importance resampling: draw the documents that look most like a target corpus.

A document's features are its runs of consecutive words, hashed into a fixed
number of buckets.  Each bucket gains by how much more frequent it is in the
target texts than in all documents; a document's weight is the mean gain of its
features.  Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement in proportion to their importance.

The noise comes from a hash of the document's id, so a rerun draws the same
documents.  Texts are read twice, once to count buckets and once to weigh, and
nothing per document is kept between; only the counts, one per bucket, pass
through Spark's driver.

Defined results: a null or empty text has no features and weight 0, and is
never drawn when `least_words` is above 0; repeated rows are each weighed and
may each be drawn; rows without `doc_id` take part under an empty id and lose
ties; empty tables give an empty result, and without target texts the gains
only reflect how rare a bucket is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import map_batches, texts
from filmlake.operators.ordering import numbered
from filmlake.session import work_dir

CRC_POLYNOMIAL = 0xEDB88320
# Longer features are too rarely of equal length to fill a matrix.
LONGEST_IN_MATRIX = 64
# Bytes of text whose words are held at once.
TEXT_BLOCK = 1 << 21


@dataclass(frozen=True)
class Resampling:
    """How documents are weighed and drawn."""

    longest_run: int = 1
    buckets: int = 10_000
    seed: int = 2024
    least_words: int = 20
    percent: int = 10


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(CRC_POLYNOMIAL), np.uint32(0))
    return table


CRC_TABLE = _crc_table()
# Letters of words in lower case, everything that separates words as a blank.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def crc_matrix(features: np.ndarray) -> np.ndarray:
    """CRC-32 of each row of a two-dimensional byte array, all rows advanced together."""
    crc = np.full(len(features), 0xFFFFFFFF, np.uint32)
    for column in features.T:
        crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


def crcs(features: list[bytes]) -> np.ndarray:
    """CRC-32 of every feature: those of equal length form one matrix each."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    result = np.empty(len(features), np.uint32)
    edges = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        places = order[start:end]
        held = [features[i] for i in places]
        if len(held[0]) > LONGEST_IN_MATRIX:
            result[places] = [zlib.crc32(f) for f in held]
        else:
            result[places] = crc_matrix(np.frombuffer(b"".join(held), np.uint8).reshape(len(held), -1))
    return result


def _blocks(data: bytes) -> Iterator[bytes]:
    """A text in pieces of about `TEXT_BLOCK` bytes, cut between words."""
    start = 0
    while len(data) - start > TEXT_BLOCK:
        end = data.rfind(b" ", start, start + TEXT_BLOCK)
        if end < start:
            end = data.find(b" ", start + TEXT_BLOCK)
        if end < start:
            break
        yield data[start:end]
        start = end + 1
    yield data[start:]


def _features(text: str, longest_run: int) -> Iterator[list[bytes]]:
    """All runs of up to `longest_run` words, block by block."""
    last: list[bytes] = []
    for block in _blocks(text.encode("utf-8", "replace").translate(WORD_BYTES)):
        words = block.split()
        found = list(words)
        for run in range(2, longest_run + 1):
            joined = last[max(0, len(last) - run + 1):] + words
            found += map(b" ".join, zip(*(joined[k:] for k in range(run)), strict=False))
        last = (last + words)[-longest_run:]
        yield found


def feature_buckets(batch: Iterable[str], rule: Resampling) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in the batch, buckets) of the features of many texts, hashing each distinct feature of a block once."""
    features: list[bytes] = []
    owners: list[tuple[int, int]] = []
    size = 0

    def hashed() -> tuple[np.ndarray, np.ndarray]:
        distinct = dict.fromkeys(features)
        bucket = dict(zip(distinct, (crcs(list(distinct)) % np.uint32(rule.buckets)).tolist(), strict=True))
        places, counts = np.array(owners, np.int64).reshape(-1, 2).T
        return np.repeat(places, counts), np.fromiter(map(bucket.__getitem__, features), np.int64, len(features))

    for place, text in enumerate(batch):
        for found in _features(text, rule.longest_run):
            features += found
            owners.append((place, len(found)))
            size += sum(map(len, found))
            if size >= TEXT_BLOCK:
                yield hashed()
                features, owners, size = [], [], 0
    yield hashed()


def bucket_counts(rows: DataFrame, rule: Resampling) -> np.ndarray:
    """How many features of the texts in `rows` fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(rule.buckets, np.int64)
        for batch in batches:
            for _, buckets in feature_buckets(batch["text"], rule):
                total += np.bincount(buckets, minlength=rule.buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    counted = map_batches(rows.select("text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.array(counted.collect(), np.int64).reshape(-1, 2)
    result = np.zeros(rule.buckets, np.int64)
    result[found[:, 0]] = found[:, 1]
    return result


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    n = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + n) / ((corpus + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(documents: DataFrame, gain: np.ndarray, rule: Resampling) -> DataFrame:
    """`doc_id`, `n_words`, `n_features` and `weight`, the mean gain rounded down, of every row."""
    def weigh_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for places, buckets in feature_buckets(batch["text"], rule):
                np.add.at(n, places, 1)
                np.add.at(total, places, gain[buckets])
            # A text of w words has w + (w - 1) + ... features, one term for each length of run.
            words = n if rule.longest_run == 1 else np.array([sum(map(len, _features(t, 1))) for t in batch["text"]], np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_features": n,
                                "weight": total // np.maximum(n, 1)})

    # Ids travel as text: next to a missing one, pandas would round them.
    keyed = texts(documents).withColumn("doc_id", F.col("doc_id").cast("string"))
    weighed = map_batches(keyed, weigh_all, "doc_id string, n_words long, n_features long, weight long")
    return weighed.withColumn("doc_id", F.col("doc_id").cast("long"))


def gumbel(seed: int, doc_id: Column) -> Column:
    """Thousandths of standard Gumbel noise, rounded down, fixed by the seed and the id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def _lowest_drawn(scored: DataFrame, n: int) -> int | None:
    """The n-th highest score.  Scores span a few ten thousand values at any size of the corpus."""
    left = n
    for score, count in sorted(scored.groupBy("score").count().collect(), reverse=True):
        left -= count
        if left <= 0:
            return score
    return None


def resample(documents: DataFrame, target: DataFrame, rule: Resampling = Resampling()) -> DataFrame:
    """Weigh every document by its likeness to the `text` of `target` and draw `percent` of those long enough.

    Returns `doc_id`, `n_features`, `weight`, `score` and `rank`: 1, 2, ... for
    the documents drawn, highest score first, and null for the others.  Only
    documents that can be drawn are sorted.
    """
    goal = target.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    gain = gains(bucket_counts(texts(documents), rule), bucket_counts(goal, rule))
    weighed = weigh(documents, gain, rule).withColumn("score", F.col("weight") + gumbel(rule.seed, F.col("doc_id")))
    path = work_dir(documents.sparkSession, "resampling")
    weighed.write.parquet(path)
    scored = documents.sparkSession.read.parquet(path)
    able = scored.filter(F.col("n_words") >= rule.least_words)
    n = able.count() * rule.percent // 100
    lowest = _lowest_drawn(able, n) if n else None
    columns = ["doc_id", "n_features", "weight", "score"]
    if lowest is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    near = (F.col("n_words") >= rule.least_words) & (F.col("score") >= lowest)
    ranked = numbered(scored.filter(near).select(*columns), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    return drawn.unionByName(scored.filter(~near).select(*columns, F.lit(None).cast("long").alias("rank")))
