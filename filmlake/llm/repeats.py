"""Removing passages that already stand in an earlier document.

A byte goes when a 50-byte string that covers it also starts in a document with
a smaller `doc_id`.  Strings are compared as a suffix sort would compare them to
a depth of 50 bytes, with a difference cover to keep the sort small:

1. Sample: places whose remainder modulo 21 is in a perfect difference set.  For
   any two equal 50-byte strings one shift below 21 leads to sampled places in
   both, with at least 30 equal bytes from there.
2. Names: sampled places are named by the hash of those 30 bytes and sorted.
   Names found in one document only rule out everything around them.
3. Merge: the remaining 50-byte strings are named, sorted, and equal neighbours
   compared; all but those of the smallest document are removed.

Names travel in blocks, one per slice of texts and range of names, so a shuffled
name costs four bytes in step 2 and seven in step 3.  Ranges grow in number with
the input, and slices in size with the ranges, so that blocks stay large.  Marks
go back in the same blocks and become one row per document there; a passage that
many documents share adds one name per document.
Exact copies of a whole text are found by its digest and skip step 3.

Defined results: null and empty texts have nothing to remove; rows without a
`doc_id` are returned as they are; texts that share an id count as one document,
so they lose nothing to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import map_batches, share_package, stored, texts
from filmlake.llm.shingles import polynomial_hashes
from filmlake.session import work_dir

LENGTH = 50
PERIOD = 21
COVER = (3, 6, 7, 12, 14)
PREFIX = LENGTH - PERIOD + 1
BLOCK_NAMES = 16 << 10
# A slice is sorted in memory, whatever the number of ranges.
SLICE_NAMES = 2 << 20
RANGE_BYTES = 16 << 20
# Bytes sent of an 8-byte name of 50 bytes of text: its range already tells the first one, given 256 ranges.
STRING_NAME_BYTES = 7

NAMED = "slice long, span int, docs binary, crcs binary, counts binary, names binary"
MARKED = "slice long, span int, docs binary, crcs binary, sizes binary, marks binary"
FOUND = "doc_id long, crc long, spans binary, marks binary"
# A text is told from others under its id by its checksum.
TEXT_KEY = ["doc_id", "crc"]


def sampled(size: int) -> np.ndarray:
    """Places of the difference cover from which `PREFIX` bytes are left."""
    places = (np.arange(0, max(size, 0), PERIOD)[:, None] + np.array(COVER)).ravel()
    return places[places + PREFIX <= size]


def _spans(names: np.ndarray, n_spans: int) -> np.ndarray:
    return ((names >> np.uint64(32)) * np.uint64(n_spans) >> np.uint64(32)).astype(np.int32)


def _runs(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several runs, one run after the other."""
    return np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _packed(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that each run of `counts` bits takes when it begins with a new byte, and the place of every bit."""
    sizes = (counts + 7) // 8
    return sizes, _runs(8 * (np.cumsum(sizes) - sizes), counts)


def _send(rows: list[tuple[int, int, np.ndarray]], n_spans: int, width: int) -> pd.DataFrame:
    """Names of a slice of documents, dealt by range, each document's in order of place."""
    names = np.concatenate([n for *_, n in rows])
    owner = np.repeat(np.arange(len(rows)), [len(n) for *_, n in rows])
    span = _spans(names, n_spans)
    order = np.argsort(span, kind="stable")
    ends = np.searchsorted(span[order], np.arange(n_spans + 1))
    ids, crcs = np.array([d for d, *_ in rows], "<i8"), np.array([c for _, c, _ in rows], "<u4")
    low = np.ascontiguousarray(names.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]
    # Named by its documents, a slice keeps its name when a task is run again.
    name = int.from_bytes(hashlib.blake2b(ids.tobytes() + crcs.tobytes(), digest_size=8).digest(), "little", signed=True)
    out = []
    for s in range(n_spans):
        part = order[ends[s]:ends[s + 1]]
        if len(part):
            held, counts = np.unique(owner[part], return_counts=True)
            out.append((name, s, ids[held].tobytes(), crcs[held].tobytes(), counts.astype("<i4").tobytes(), low[part].tobytes()))
    return pd.DataFrame(out, columns=["slice", "span", "docs", "crcs", "counts", "names"])


def _comparer(width: int, earlier_only: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Mark the names of one range that other documents hold, or only those that an earlier one holds."""
    def compare(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
        docs = np.frombuffer(b"".join(sent["docs"]), "<i8")
        crcs = np.frombuffer(b"".join(sent["crcs"]), "<u4")
        counts = np.frombuffer(b"".join(sent["counts"]), "<i4")
        raw = np.frombuffer(b"".join(sent["names"]), np.uint8).reshape(-1, width)
        names = np.zeros(len(raw), np.uint64)
        for i in range(width):
            names |= raw[:, i].astype(np.uint64) << np.uint64(8 * i)
        owner = np.repeat(docs, counts)
        order = np.argsort(names, kind="stable")
        begins = np.flatnonzero(np.concatenate([[True], names[order][1:] != names[order][:-1]]))
        sizes = np.diff(np.append(begins, len(order)))
        first = np.repeat(np.minimum.reduceat(owner[order], begins), sizes)
        marks = np.zeros(len(order), bool)
        marks[order] = (owner[order] > first if earlier_only
                        else np.repeat(np.maximum.reduceat(owner[order], begins), sizes) > first)
        ends = np.cumsum(counts)
        held = np.flatnonzero(np.add.reduceat(marks, ends - counts) > 0)
        sizes, places = _packed(counts[held])
        bits = np.zeros(8 * sizes.sum(), bool)
        bits[places] = marks[_runs(ends[held] - counts[held], counts[held])]
        packed, byte_ends = np.packbits(bits), np.append(0, np.cumsum(sizes))
        cuts = np.searchsorted(held, np.append(0, np.cumsum([len(c) // 4 for c in sent["counts"]])))
        rows = [(name, key[0], docs[held[a:b]].tobytes(), crcs[held[a:b]].tobytes(), sizes[a:b].astype("<i4").tobytes(),
                 packed[byte_ends[a]:byte_ends[b]].tobytes())
                for name, a, b in zip(sent["slice"], cuts[:-1], cuts[1:], strict=True) if a < b]
        return pd.DataFrame(rows, columns=["slice", "span", "docs", "crcs", "sizes", "marks"])

    return compare


def _by_document(blocks: pd.DataFrame) -> pd.DataFrame:
    """The marks of a slice, one row per document with the ranges that hold marks and their bits."""
    docs = np.frombuffer(b"".join(blocks["docs"]), "<i8")
    crcs = np.frombuffer(b"".join(blocks["crcs"]), "<u4")
    sizes = np.frombuffer(b"".join(blocks["sizes"]), "<i4").astype(np.int64)
    spans = np.repeat(blocks["span"].to_numpy("<i4"), [len(s) // 4 for s in blocks["sizes"]])
    order = np.lexsort((spans, crcs, docs))
    marks = np.frombuffer(b"".join(blocks["marks"]), np.uint8)[_runs((np.cumsum(sizes) - sizes)[order], sizes[order])]
    docs, crcs, spans, byte_ends = docs[order], crcs[order], spans[order], np.append(0, np.cumsum(sizes[order]))
    cuts = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (crcs[1:] != crcs[:-1]), [True]]))
    rows = [(docs[a], crcs[a], spans[a:b].tobytes(), marks[byte_ends[a]:byte_ends[b]].tobytes())
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pd.DataFrame(rows, columns=[*TEXT_KEY, "spans", "marks"])


def _marked(names: np.ndarray, n_spans: int, found: list) -> np.ndarray:
    """Which of a document's names were marked, put back in order of place."""
    result, span = np.zeros(len(names), bool), _spans(names, n_spans)
    order = np.argsort(span, kind="stable")
    ends = np.searchsorted(span[order], np.arange(n_spans + 1))
    for f in found:
        held = np.frombuffer(f["spans"], "<i4")
        counts = ends[held + 1] - ends[held]
        bits = np.unpackbits(np.frombuffer(f["marks"], np.uint8)).astype(bool)
        result[order[_runs(ends[held], counts)]] |= bits[_packed(counts)[1]]
    return result


def _sample_names(data: bytes) -> np.ndarray:
    return polynomial_hashes(data, sampled(len(data)), PREFIX)


def _candidates(data: bytes, n_spans: int, marks: list) -> np.ndarray:
    """Places of 50-byte strings that hold a marked sample."""
    at = sampled(len(data))[_marked(_sample_names(data), n_spans, marks)]
    steps = np.zeros(len(data) + 2, np.int32)
    np.add.at(steps, np.maximum(at - (PERIOD - 1), 0), 1)
    np.add.at(steps, at + 1, -1)
    places = np.flatnonzero(np.cumsum(steps) > 0)
    return places[places + LENGTH <= len(data)]


def _name(frame: DataFrame, names_of: Callable[[bytes, object], np.ndarray], n_spans: int, width: int) -> DataFrame:
    most = min(SLICE_NAMES, BLOCK_NAMES * n_spans)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            marks = batch["found"] if "found" in batch else [None] * len(batch)
            for doc_id, crc, text, found in zip(batch["doc_id"], batch["crc"], batch["text"], marks, strict=True):
                data = text.encode("utf-8", "replace")
                if len(names := names_of(data, found)):
                    rows.append((doc_id, crc, names))
                    size += len(names)
                if size >= most:
                    yield _send(rows, n_spans, width)
                    rows, size = [], 0
        if rows:
            yield _send(rows, n_spans, width)

    return map_batches(frame, send, NAMED)


def _compared(named: DataFrame, width: int, earlier_only: bool) -> DataFrame:
    """One row of marks per document, or a few where equal texts or a task run again came in several slices."""
    marked = named.groupBy("span").applyInPandas(_comparer(width, earlier_only), MARKED)
    return marked.groupBy("slice").applyInPandas(_by_document, FOUND)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Per document: `n_bytes`, `n_removed`, `n_spans` (removed runs) and the `kept` bytes' digest and text."""
    spark = documents.sparkSession
    share_package(spark)
    root = work_dir(spark, "repeats")
    every = texts(documents).withColumn("crc", F.crc32(F.col("text").cast("binary")))
    sizes = stored(every.select(*TEXT_KEY, F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")), f"{root}/sizes")
    n_spans = 1 + (sizes.agg(F.sum("n_bytes")).first()[0] or 0) // RANGE_BYTES
    firsts = sizes.groupBy("sha").agg(F.min("doc_id").alias("first_id"))
    copies = sizes.join(firsts, "sha").filter("doc_id > first_id and n_bytes >= 50").select(*TEXT_KEY).distinct()

    known = every.filter("doc_id is not null")
    samples = stored(_compared(_name(known, lambda data, _: _sample_names(data), n_spans, 4), 4, False), f"{root}/samples")
    found = (samples.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("spans", "marks")).alias("found"))
             .join(copies, TEXT_KEY, "left_anti"))
    shared = stored(known.join(found, TEXT_KEY), f"{root}/shared")

    def string_names(data: bytes, marks: list) -> np.ndarray:
        return polynomial_hashes(data, _candidates(data, n_spans, marks), LENGTH)

    strings = stored(_compared(_name(shared, string_names, n_spans, STRING_NAME_BYTES), STRING_NAME_BYTES, True), f"{root}/strings")
    repeated = strings.groupBy(*TEXT_KEY).agg(F.collect_list(F.struct("spans", "marks")).alias("repeated"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, marks, again in zip(batch["doc_id"], batch["text"], batch["found"], batch["repeated"], strict=True):
                data = text.encode("utf-8", "replace")
                places = _candidates(data, n_spans, marks)
                at = places[_marked(polynomial_hashes(data, places, LENGTH), n_spans, again)]
                steps = np.zeros(len(data) + 1, np.int32)
                np.add.at(steps, at, 1)
                np.add.at(steps, at + LENGTH, -1)
                gone = np.cumsum(steps[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    changed = map_batches(shared.join(repeated, TEXT_KEY), cut,
                          "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    copied = F.col("copied").isNotNull()
    others = (sizes.join(strings.select(*TEXT_KEY).distinct(), TEXT_KEY, "left_anti")
              .join(copies.select(*TEXT_KEY, F.lit(True).alias("copied")), TEXT_KEY, "left"))
    return changed.unionByName(others.select(
        "doc_id", "n_bytes", F.when(copied, F.col("n_bytes")).otherwise(0).alias("n_removed"),
        F.when(copied, 1).otherwise(0).cast("long").alias("n_spans"),
        F.when(copied, hashlib.sha256(b"").hexdigest()).otherwise(F.col("sha")).alias("kept_sha256"),
        F.when(copied, F.lit(b"")).alias("kept")))
