"""Recall of the near-duplicate search on texts made up for the test, with nodes small enough to branch."""

import random

import numpy as np
import pytest

from filmlake.llm import near_duplicates, shingles
from filmlake.llm.near_duplicates import Similarity


def test_common_shingles_equal_set_intersections(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    r = np.random.default_rng(3)
    sets = [np.unique(r.integers(0, 60, r.integers(1, 50))).astype(np.uint64) for _ in range(12)]
    left, right = np.arange(5), np.arange(5, 12)
    got = near_duplicates.common_shingles(sets, left, right)
    assert got.tolist() == [[len(set(sets[i]) & set(sets[j])) for j in right] for i in left]


@pytest.mark.parametrize("rule", [Similarity(shingle_words=3, percent=85), Similarity(shingle_words=3, percent=85, small_node=8, block=5)])
def test_links_just_above_the_threshold_are_found(spark, rule):
    r = random.Random(11)
    texts = []

    def word():
        return "".join(r.choice("abcdefgh") for _ in range(5))

    for _ in range(12):
        base = [word() for _ in range(120)]
        for _ in range(25):
            copy = list(base)
            for at in r.sample(range(120), r.randint(1, 5)):
                copy[at] = word()
            texts.append(" ".join(copy))
    sets = [shingles.exact_set(t, 3) for t in texts]
    group, close = list(range(len(texts))), 0
    for b in range(len(texts)):
        for a in range(b):
            common = len(sets[a] & sets[b])
            share = 100 * common / (len(sets[a]) + len(sets[b]) - common)
            if share >= 85:
                close += share < 90
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert close > 300
    found = near_duplicates.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), rule)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_only_texts_near_the_wanted_ids_are_joined(spark):
    documents = spark.range(5000).selectExpr("id as doc_id", "string(id) as text")
    near = near_duplicates.texts_near(spark.createDataFrame([(7,), (7,), (4000,), (None,)], "doc_id long"), documents).collect()
    assert {(7, "7"), (4000, "4000")} <= {tuple(r) for r in near}
    assert len(near) < 50


def test_classes_that_meet_in_several_nodes_are_compared_once(spark):
    rule = Similarity()
    alike, other = bytes(shingles.SKETCH), bytes([9]) * shingles.SKETCH
    nodes = [(node, rep, short, 3, 30) for node in range(8) for rep, short in ((1, alike), (2, alike), (3, other))]
    groups = spark.createDataFrame([], "node_id long, component long")
    found = near_duplicates._blocks(spark.createDataFrame(nodes, "node long, rep long, short binary, n long, shingles long"), groups, rule)
    assert sorted(r.rep for r in found.collect()) == [1, 2]
