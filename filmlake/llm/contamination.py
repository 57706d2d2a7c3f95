"""Finding benchmark items that leaked into documents, also when slightly edited.

An item counts as leaked where a passage of the document is within
`distance_percent` of the item's length in edit distance, after lower-casing and
reading punctuation and white space as single blanks.

1. Regions: an edit destroys at most eight 8-grams, so a leaked passage keeps
   most of its item's.  Only stretches dense in known 8-grams are looked at
   further; no leak within the distance is lost here.
2. Embedding: windows of item size are sent down random walks (Chechik, Goldenberg
   and Koucky's embedding), which turn a small edit distance into a small number
   of differing places.
3. Bit sampling: windows and items that agree in a few sampled places of any walk
   are candidates.  `walks` and `tables` set the chance of missing one.
4. Candidates are confirmed by their exact edit distance to the whole item.

Items are sent to the tasks in blocks of at most `ITEM_BLOCK_CHARS`, so what is
broadcast is bounded however many items there are.

Defined results: null and empty texts hold no leak; items with fewer than
`SHORTEST` characters would match by chance and are not searched; repeated rows
of a document give one result per item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import map_batches, texts
from filmlake.operators.keys import join_nullsafe

GRAM = 8
SHORTEST = 24
ITEM_BLOCK_CHARS = 16_000_000
SLOT_BITS = 22
WINDOWS = 20_000
BATCH = 1000
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class Search:
    distance_percent: int = 5
    walks: int = 4
    tables: int = 16
    places: int = 12


def normal(text: str) -> bytes:
    return b" ".join(text.encode("utf-8", "replace").translate(_LETTERS).split())


def _gram_slots(data: bytes) -> np.ndarray:
    """A table slot for the 8-gram at every place."""
    if len(data) < GRAM:
        return np.zeros(0, np.int64)
    grams = np.frombuffer(data, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | (grams[width:] << np.uint64(8 * width))
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.intp)


def walk(windows: np.ndarray, seed: int) -> np.ndarray:
    """Embed rows of bytes: each walk repeats or passes a byte by a random bit of place and byte."""
    n, width = windows.shape
    steps = 3 * width
    passes = np.random.default_rng(seed).integers(0, 2, (steps, 256), np.uint8)
    padded = np.concatenate([windows, np.zeros((n, 1), np.uint8)], axis=1)
    out, at, rows = np.empty((steps, n), np.uint8), np.zeros(n, np.int64), np.arange(n)
    for j in range(steps):
        out[j] = padded[rows, at]
        at = np.minimum(at + passes[j][out[j]], width)
    return out


def fewest_edits(item: bytes, passage: bytes) -> int:
    """Edit distance between `item` and the closest part of `passage`, by bit-parallel columns."""
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    equal: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        equal[c] |= 1 << i
    rise, fall, score = full, 0, len(item)
    best = score
    for c in passage:
        same = equal.get(c, 0)
        diagonal = (((same & rise) + rise) ^ rise) | same | fall
        up, down = fall | (~(diagonal | rise) & full), rise & diagonal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        rise, fall = down | (~(diagonal | up) & full), up & diagonal
    return best


class Index:
    """Items of similar length, found by region, walk and sampled places."""

    def __init__(self, items: list[tuple[int, bytes]], rule: Search, known: np.ndarray, band: int) -> None:
        self.items, self.rule, self.bit = items, rule, np.uint32(1 << band)
        self.width = min(len(t) for _, t in items)
        self.longest = max(len(t) for _, t in items)
        for _, t in items:
            known[_gram_slots(t)] |= self.bit
        self.least = self.width - GRAM + 1 - GRAM * (self.width * rule.distance_percent // 100 + 1)
        # A leak's own window may hold all the edits that its longest item allows.
        self.least_at_start = self.width - GRAM + 1 - GRAM * (self.longest * rule.distance_percent // 100)
        self.samples = np.random.default_rng(5).integers(0, 3 * self.width, (rule.tables, rule.places))
        self.tables: list[dict[bytes, list[int]]] = []
        for keys in self._keys(np.array([np.frombuffer(t[:self.width], np.uint8) for _, t in items])):
            table: dict[bytes, list[int]] = defaultdict(list)
            for i, key in enumerate(keys):
                table[key].append(i)
            self.tables.append(table)

    def _keys(self, windows: np.ndarray) -> Iterator[list[bytes]]:
        for seed in range(self.rule.walks):
            embedded = walk(windows, seed)
            for places in self.samples:
                sampled = np.ascontiguousarray(embedded[places].T)
                yield sampled.view(f"V{len(places)}").ravel().tolist()

    def starts(self, data: bytes, marks: np.ndarray) -> np.ndarray:
        """Word starts from which a leak could begin."""
        hits = np.zeros(len(marks) + 1, np.int32)
        np.cumsum((marks & self.bit) != 0, out=hits[1:])
        span = self.width - GRAM + 1
        if len(hits) <= span:
            return np.zeros(0, np.int64)
        dense = np.flatnonzero(hits[span:] - hits[:-span] >= self.least)
        if not len(dense):
            return dense
        near = np.zeros(len(data) + 1, np.int32)
        np.add.at(near, np.maximum(dense - self.longest, 0), 1)
        np.add.at(near, np.minimum(dense + GRAM, len(data)), -1)
        letters = np.frombuffer(data, np.uint8)
        begins = np.concatenate([[True], letters[:-1] == 32])
        found = np.flatnonzero(begins & (np.cumsum(near[:-1]) > 0))
        found = found[found + self.width <= len(data)]
        return found[hits[found + span] - hits[found] >= self.least_at_start]

    def search(self, texts: list[bytes], marks: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """(text number, item id, edits) of every leak; `marks` name the indexes that know each 8-gram."""
        waiting: list[tuple[int, np.ndarray]] = []
        size = 0
        for number, data in enumerate(texts):
            found = self.starts(data, marks[number])
            for at in range(0, len(found), WINDOWS):
                waiting.append((number, found[at:at + WINDOWS]))
                size += len(waiting[-1][1])
                if size >= WINDOWS:
                    yield from self._compare(texts, waiting)
                    waiting, size = [], 0
        if waiting:
            yield from self._compare(texts, waiting)

    def _compare(self, texts: list[bytes], places: list[tuple[int, np.ndarray]]) -> Iterator[tuple[int, int, int]]:
        windows = np.concatenate([np.frombuffer(texts[n], np.uint8)[at[:, None] + np.arange(self.width)] for n, at in places])
        numbers = np.concatenate([np.full(len(at), n) for n, at in places]).tolist()
        starts = np.concatenate([at for _, at in places]).tolist()
        tried, best = set(), {}
        for table, keys in zip(self.tables, self._keys(windows), strict=True):
            for row, key in enumerate(keys):
                for i in table.get(key, ()):
                    number, start = numbers[row], starts[row]
                    place = (number, i, start // self.width)
                    if place in tried or best.get((number, i)) == 0:
                        continue
                    tried.add(place)
                    item = self.items[i][1]
                    most = len(item) * self.rule.distance_percent // 100
                    reach = self.width + most
                    edits = fewest_edits(item, texts[number][max(0, start - reach):start + len(item) + reach])
                    if edits <= most:
                        best[number, i] = min(edits, best.get((number, i), edits))
        for (number, i), edits in best.items():
            yield number, self.items[i][0], edits


def build_indexes(items: list[tuple[int, str]], rule: Search) -> tuple[list[Index], np.ndarray]:
    """One index per length band, up to twice its shortest item, and the bands that know each 8-gram."""
    ordered = sorted(((i, normal(t)) for i, t in items), key=lambda x: (len(x[1]), x[0]))
    bands: list[list[tuple[int, bytes]]] = []
    for item in ordered:
        if len(item[1]) >= SHORTEST:
            if not bands or len(item[1]) > 2 * len(bands[-1][0][1]):
                bands.append([])
            bands[-1].append(item)
    known = np.zeros(1 << SLOT_BITS, np.uint32)
    return [Index(band, rule, known, n) for n, band in enumerate(bands)], known


def find_leaks(documents: DataFrame, items: DataFrame, rule: Search = Search()) -> DataFrame:
    """`doc_id`, `item_id` and `edits` of every benchmark item found in a document."""
    spark = documents.sparkSession
    known = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropna().distinct()
    chars = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // ITEM_BLOCK_CHARS
    found = spark.createDataFrame([], "doc_id long, item_id long, edits int")
    for block in range(blocks):
        # Each block holds about ITEM_BLOCK_CHARS characters whatever the table's size.
        part = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in part])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            indexes, known = build_indexes(shared.value, rule)
            for whole, at in ((b, i) for b in batches for i in range(0, len(b), BATCH)):
                batch = whole.iloc[at:at + BATCH]
                data = [normal(t) for t in batch["text"]]
                ids = batch["doc_id"].tolist()
                marks = [known[_gram_slots(d)] for d in data]
                rows = [(ids[n], item, edits) for index in indexes for n, item, edits in index.search(data, marks)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])

        found = found.unionByName(map_batches(texts(documents), search, "doc_id long, item_id long, edits int"))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_leaks(documents: DataFrame, items: DataFrame, rule: Search = Search()) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without `doc_id` stay."""
    leaking = find_leaks(documents, items, rule).select("doc_id").distinct()
    return join_nullsafe(documents, leaking, ["doc_id"], "left_anti", nulls_match=False)
