"""Near duplicates by a chosen-path set similarity join.

Texts with equal shingle sets form one class, and only its smallest `doc_id`
takes part.  Every tree sends each class down paths: a node picks a few of the
minwise positions, and classes go on together where their tokens there agree.
Nodes of at most `small_node` classes are compared exhaustively, larger ones
branch again, and independent trees repeat this so that a pair at the threshold
is hardly ever missed.  Below a large node a class has 1 / threshold paths on
average: pairs at the threshold keep meeting, less similar ones thin out.

Comparison goes in two steps.  First every class meets the smallest one of its
node.  Then classes that are not connected yet are compared with each other in
blocks: sketches tell which classes are possible partners, and the full sets of
these decide, once for partners that meet in several trees.  Only as many links
are reported as connect the classes, so a group of n near copies gives about n
links, and pairs just below the threshold give none.

Defined results: texts without words are linked with nothing and kept; rows with
a null `doc_id` or a repeated one are each judged by their own text; an empty
table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm import shingles
from filmlake.llm.components import components
from filmlake.llm.documents import map_batches, stored, texts
from filmlake.session import work_dir


SUBTREES = 3
DEEPEST = 12
# Shingles whose occurrence in the sets of a block is counted at once.
COLUMNS = 2048
# Bits that mark wanted documents by the hash of their id, 64 to a row.
MARKS = 1 << 24


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how the search branches."""

    shingle_words: int = 5
    percent: int = 80
    trees: int = 4
    branches: int = 2
    small_node: int = 4096
    block: int = 1024
    # Shingles of a block, which bounds the memory of a comparison of long texts.
    block_shingles: int = 1 << 21
    # Sketches differ from true similarity by chance; pairs are dropped only this far below.
    slack: float = 0.2

    @property
    def least_matches(self) -> int:
        return int((self.percent / 100 - self.slack) * shingles.SKETCH)


def _paths(node: np.ndarray, sketch: np.ndarray, k: int) -> np.ndarray:
    """The k-th child of each row's node: rows go on together where their token at its position agrees."""
    at = shingles.mix(node + np.uint64((k + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    token = sketch[np.arange(len(node)), (at % np.uint64(shingles.SKETCH)).astype(np.int64)]
    return shingles.mix(at ^ (token.astype(np.uint64) << np.uint64(17)) + np.uint64(1))


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), shingles.SKETCH)


def sketch_documents(documents: DataFrame, rule: Similarity) -> DataFrame:
    """Per document the size and digest of its shingle set and its minwise tokens."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles.shingle_set(text, rule.shingle_words)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                             shingles.sketch(found).tobytes()) if len(found) else (0, None, None))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_shingles", "set_key", "sketch"])], axis=1)

    return map_batches(texts(documents), read, "doc_id long, n_shingles long, set_key binary, sketch binary")


def _branch(members: DataFrame, rule: Similarity, level: int) -> DataFrame:
    """Start the trees at level 0, else send (`node`, `rep`, `size`, `sketch`) one level down.

    A node that proves too large starts `SUBTREES` paths.  Further down each node
    has one child, and some, by a hash of the node, a second one.
    """
    second = (1 << 32) * (100 / rule.percent - 1)

    def go(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            sketch = _matrix(batch["sketch"], "<u4")
            short = np.array([row.tobytes() for row in (sketch & 255).astype(np.uint8)], object)
            starts = ([np.full(len(batch), t + 1, np.uint64) for t in range(rule.trees)] if level == 0
                      else [batch["node"].to_numpy().astype(np.uint64)])
            for start in starts:
                for k in range(rule.branches if level == 0 else SUBTREES if level == 1 else 2):
                    on = np.full(len(batch), True)
                    if level > 1 and k:
                        on = (shingles.mix(start) >> np.uint64(32)) < second
                    yield pd.DataFrame({"node": _paths(start[on], sketch[on], k).astype(np.int64), "rep": batch["rep"][on],
                                        "size": batch["size"][on], "short": short[on]})

    return map_batches(members, go, "node long, rep long, size long, short binary")


def _nodes(reps: DataFrame, rule: Similarity, root: str) -> DataFrame:
    """Members of all nodes that are small enough, each with the node's smallest member."""
    level, members, found = 0, _branch(reps, rule, 0), None
    while True:
        first = members.groupBy("node").agg(F.min(F.struct("rep", "short")).alias("first"), F.count("*").alias("n"),
                                            F.sum("size").alias("shingles")).filter("n > 1")
        here = stored(members.join(first, "node"), f"{root}/nodes-{level}")
        # Past this depth what still agrees is alike throughout; blocks compare any size.
        small = here.filter(F.col("n") <= rule.small_node) if level < DEEPEST else here
        found = small if found is None else found.unionByName(small)
        large = here.filter(F.col("n") > rule.small_node)
        if level == DEEPEST or large.isEmpty():
            return found
        level += 1
        members = _branch(large.select("node", "rep").join(reps, "rep"), rule, level)


def _alike(pairs: DataFrame, rule: Similarity) -> DataFrame:
    """Pairs whose short sketches do not rule out a link."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch.empty:
                same = (_matrix(batch["short_a"], "u1") == _matrix(batch["short_b"], "u1")).sum(axis=1)
                yield batch.loc[same >= rule.least_matches, ["a", "b"]]

    return map_batches(pairs, keep, "a long, b long").distinct()


def texts_near(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """The texts with a `doc_id` in `ids` and a few others, which a join by `doc_id` has to drop.

    Only marks for the hashes of the ids are broadcast, at most `MARKS` bits, so
    that join need not shuffle all texts and no task holds all ids.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    place, bit = F.shiftright("mark", 6).alias("place"), F.expr("shiftleft(1L, int(mark & 63))")
    marked = ids.select(mark.alias("mark")).groupBy(place).agg(F.bit_or(bit).alias("bits"))
    return (texts(documents).withColumn("mark", mark).withColumn("place", place).join(F.broadcast(marked), "place")
            .filter(F.col("bits").bitwiseAND(bit) != 0).select("doc_id", "text"))


def confirm(pairs: DataFrame, documents: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (`a`, `b`) whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, left = None, set()
        for batch in batches:
            linked = []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"], strict=True):
                if text_a != last:
                    last, left = text_a, shingles.exact_set(text_a, rule.shingle_words)
                right = shingles.exact_set(text_b, rule.shingle_words)
                common = len(left & right)
                linked.append(100 * common >= rule.percent * (len(left) + len(right) - common))
            yield batch.loc[np.array(linked, bool), ["a", "b"]]

    every = texts_near(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), documents)
    with_b = pairs.join(every.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    both = with_b.join(every.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    return map_batches(both.select("a", "b", "text_a", "text_b"), compare, "a long, b long").distinct()


def _blocks(nodes: DataFrame, groups: DataFrame, rule: Similarity) -> DataFrame:
    """Classes with a possible partner that they are not connected with, each `meeting` holding those that partners join.

    A node is cut into blocks by number and length of its texts; every two blocks
    meet once.  Meetings of the same classes in several nodes are one.
    """
    tagged = (nodes.select("node", "rep", "short", "n", "shingles").join(groups, F.col("rep") == F.col("node_id"), "left")
              .select("node", "rep", "short", "n", "shingles", F.coalesce("component", "rep").alias("component")))
    mixed = tagged.groupBy("node").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x <> y")
    n_blocks = F.ceil(F.greatest(F.col("n") / rule.block, F.col("shingles") / rule.block_shingles)).cast("int")
    dealt = (tagged.join(mixed.select("node"), "node", "left_semi")
             .withColumn("own", F.pmod(F.xxhash64("rep"), n_blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
             .groupBy("node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.sort_array(F.collect_list(F.struct("rep", "component", (F.col("own") > F.col("other")).cast("long").alias("block"), "short")))
                  .alias("members")).select("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                rep, group, block = (np.array([m[c] for m in members], np.int64) for c in ("rep", "component", "block"))
                short = np.frombuffer(b"".join(m["short"] for m in members), np.uint8).reshape(len(rep), -1)
                across = block.min() != block.max()
                joined = np.arange(len(rep))
                for i in range(len(rep) - 1):
                    same = (short[i + 1:] == short[i]).sum(axis=1)
                    hit = (same >= rule.least_matches) & (group[i + 1:] != group[i])
                    if across:
                        hit &= block[i + 1:] != block[i]
                    if hit.any():
                        joined[np.isin(joined, joined[i + 1:][hit])] = joined[i]
                found = pd.DataFrame({"rep": rep, "component": group, "block": block})
                for _, rows in found.groupby(joined):
                    if len(rows) > 1:
                        key = hashlib.blake2b(rows[["rep", "block"]].to_numpy().tobytes(), digest_size=16).digest()
                        yield rows.assign(meeting=key)

    return map_batches(dealt, compare, "meeting binary, rep long, component long, block long").distinct()


def common_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets in `left` with those in `right`, exact, by products of 0-1 matrices."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(place, minlength=len(values)) > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[place]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float64)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held[left] @ held[right].T
    return common


def connecting_links(rep: np.ndarray, group: np.ndarray, hits: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """As many of the `hits` between `left` and `right` as are needed to connect what all of them connect."""
    group = group.copy()
    links = []
    for i, j in np.argwhere(hits):
        a, b = left[i], right[j]
        if group[a] != group[b]:
            links.append((min(rep[a], rep[b]), max(rep[a], rep[b])))
            group[group == group[b]] = group[a]
    return links


def _linked(blocks: DataFrame, documents: DataFrame, rule: Similarity, root: str) -> DataFrame:
    """Links (`a`, `b`) between the classes that meet in `blocks`, judged on their full shingle sets."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"rep": batch["doc_id"], "shingles": [
                shingles.shingle_set(text, rule.shingle_words).tobytes() for text in batch["text"]]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        rep, group, block = (rows[c].to_numpy() for c in ("rep", "component", "block"))
        left = right = np.arange(len(rows))
        if block.min() != block.max():
            left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        sizes = np.array([len(s) for s in sets], np.float64)
        common = common_shingles(sets, left, right)
        hits = 100 * common >= rule.percent * (sizes[left][:, None] + sizes[right][None, :] - common)
        hits &= group[left][:, None] != group[right][None, :]
        return pd.DataFrame(connecting_links(rep, group, hits, left, right), columns=["a", "b"])

    meetings = stored(blocks, f"{root}/blocks")
    asked = meetings.select(F.col("rep").alias("doc_id")).distinct()
    sets = stored(map_batches(texts_near(asked, documents).join(asked, "doc_id", "left_semi"), read, "rep long, shingles binary"), f"{root}/sets")
    return meetings.join(sets, "rep").groupBy("meeting").applyInPandas(compare, "a long, b long").distinct()


def find_groups(documents: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Per document `n_shingles`, its `component_id` (smallest `doc_id` reachable) and whether it is `kept`."""
    root = work_dir(documents.sparkSession, "near-duplicates")
    sketches = stored(sketch_documents(documents, rule), f"{root}/sketches")
    classes = stored(
        sketches.filter("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("m"))
        .select("set_key", F.col("m.doc_id").alias("rep"), F.col("m.n_shingles").alias("size"), "m.sketch"), f"{root}/classes")
    nodes = _nodes(classes.select("rep", "size", "sketch"), rule, root)

    firsts = nodes.filter(F.col("first.rep") != F.col("rep")).select(
        F.col("first.rep").alias("a"), F.col("rep").alias("b"), F.col("first.short").alias("short_a"), F.col("short").alias("short_b"))
    pairs = stored(_alike(firsts, rule), f"{root}/pairs")
    links = stored(confirm(pairs, documents, rule), f"{root}/links-first")
    groups = components(links).withColumnRenamed("node", "node_id")
    rest = stored(_linked(_blocks(nodes, groups, rule), documents, rule, root), f"{root}/links-rest")
    groups = components(links.unionByName(rest))

    of_class = classes.select("set_key", "rep").join(groups, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.col("doc_id").eqNullSafe(F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))).alias("kept"))
