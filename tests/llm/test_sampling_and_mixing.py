"""Resampling, infilling and source mixing against plain versions, on small rows made up for the test."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm import infilling, mixing, resampling
from filmlake.llm.mixing import Curriculum
from filmlake.llm.resampling import Resampling

SCHEMA = "doc_id long, text string, source string, size long, weight string, rank string, form string, slice string, place string"


def prose(random_, n):
    return " ".join("".join(random_.choice("abcdefgh") for _ in range(random_.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, source): one source with most rows, a null source, repeated rows and ids, odd and empty texts."""
    r = random.Random(5)
    found = [(i, prose(r, r.randint(1, 60)), "big" if i % 3 else f"s{i % 5}") for i in range(150)]
    odd = ["", None, " \n\t", "é" * 90, "Ünï 漢字。漢字 x1y2", "x" * 3000, "A-B c_d\x00e\x7ff", "has <S> inside", "1 2 3 " * 30, "<P", "😀a😀", "ab" * 40 + "\n"]
    found += [(200 + i, text, None if i % 2 else "odd") for i, text in enumerate(odd)]
    return [*found, found[0], found[0], (3, "another text under a used id", "big"), (None, prose(r, 40), "big"), ((1 << 53) + 1, prose(r, 40), "s1")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*row, 1, "w", "r", "f", "s", "p") for row in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_features(text, longest_run):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("rule", [Resampling(), Resampling(longest_run=3, buckets=50, seed=7, least_words=5, percent=35)])
def test_resampling_equals_a_plain_version(spark, documents, rows, rule):
    def buckets(text):
        return [zlib.crc32(f.encode()) % rule.buckets for f in plain_features(text, rule.longest_run)[1]]

    goal = ["abc bad cafe", None, "a b a b a", "1 2 3"]
    corpus, target = (np.bincount([b for t in side for b in buckets(t)], minlength=rule.buckets) for side in ([r[1] for r in rows], goal))
    gain = [math.floor(1000 * math.log((t + 1) * (corpus.sum() + rule.buckets) / ((s + 1) * (target.sum() + rule.buckets))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    expected = []
    for doc_id, text, _ in rows:
        held = buckets(text)
        weight = sum(gain[b] for b in held) // len(held) if held else 0
        h = int(digest(f"{rule.seed}:{'' if doc_id is None else doc_id}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((doc_id, len(held), weight, score, len(plain_features(text, 1)[0]) >= rule.least_words))
    able = sorted((-e[3], e[0] is None, e[0] or 0, e[:4]) for e in expected if e[4])
    drawn = [e[3] for e in able[:len(able) * rule.percent // 100]]
    got = resampling.resample(documents, spark.createDataFrame([(t,) for t in goal], "text string"), rule).collect()
    assert sorted((tuple(r)[:4] for r in got), key=repr) == sorted((e[:4] for e in expected), key=repr)
    assert [tuple(r)[:4] for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn
    assert sorted(r.rank for r in got if r.rank) == list(range(1, len(drawn) + 1)) and drawn


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    monkeypatch.setattr(resampling, "TEXT_BLOCK", 16)
    text = prose(random.Random(2), 300) + " " + "q" * 100 + " end"
    rule = Resampling(longest_run=2, buckets=97)
    got = np.concatenate([b for _, b in resampling.feature_buckets([text, "", text], rule)])
    want = [zlib.crc32(f.encode()) % 97 for f in plain_features(text, 2)[1]]
    assert sorted(got) == sorted(want * 2)


def test_infilling_equals_a_plain_version(documents, rows):
    texts = infilling.fill_in_middle(documents)
    got = texts.withColumn("text", infilling.restored(F.col("form"), F.col("output"))).collect()
    expected, forms = [], set()
    for doc_id, text, _ in rows:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        n, key = len(units), digest(f"1:{'' if doc_id is None else doc_id}")
        h = [int(key[i:i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        a, b, c = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{a}<S>{c}<M>{b}", "spm": f"<S>{c}<P>{a}<M>{b}"}[form]
        expected.append((doc_id, n, form, *((None, None) if form == "plain" else (len(a), len(b))), output, text))
        forms.add(form)
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr) and forms == {"plain", "psm", "spm"}


def test_every_cut_is_found_through_the_tree():
    r = random.Random(1)
    for block in (1, 2, 3, 7, 64):
        for _ in range(30):
            text = "".join(r.choice("aab é漢1\n") for _ in range(r.randint(0, 90))) + "z" * r.choice([0, 0, 40]) + r.choice(["", "-"])
            starts = [m.start() for m in infilling.UNIT.finditer(text)] + [len(text)]
            index = infilling.UnitIndex(text, block)
            assert index.units == len(starts) - 1 and [index.place(i) for i in range(len(starts))] == starts


def plain_targets(sizes, plan):
    """Shares by weight; what lies above a source's limit is dealt again among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: plan.weights[i % len(plan.weights)] for i, s in enumerate(names)}
    target, free = dict.fromkeys(names, 0.0), set(names)
    while free:
        left = sum(sizes.values()) - sum(target[s] for s in names if s not in free)
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > plan.most_passes * sizes[s]}
        target |= {s: plan.most_passes * sizes[s] for s in above} if above else share
        free -= above or free
    return target


def test_mix_meets_every_target(documents, rows):
    plan = Curriculum(weights=(9, 2, 1))
    got = mixing.schedule(documents, plan).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    target = plain_targets(sizes, plan)
    assert any(target[s] == 3 * sizes[s] for s in sizes) and len(got) == len(rows)
    for source, size in sizes.items():
        held = [r for r in got if r.source == source]
        assert {(r.source_size, round(r.target, 6)) for r in held} == {(size, round(target[source], 6))}
        assert sum(r.taken for r in held) == round(target[source])
    assert all(0 <= r.taken <= 3 * r.size and r.taken == sum(p.words for p in r.passes) for r in got)
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.schedule(documents.repartition(5), plan).collect()))


def test_sources_come_early_or_late_as_their_tilt_says(spark):
    # Three sources of equal weight: one fades out, one is even, one fades in.
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
                                    F.lit("one two three four").alias("text"))
    order = mixing.training_order(mixing.schedule(docs, Curriculum(weights=(1,), tilts=(-1.0, 0.0, 1.0)))).collect()
    positions = [r.position for r in order]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1 and len(order) == 3000
    first_half = {s: sum(r.source == s and r.position < 0.5 for r in order) for s in ("s0", "s1", "s2")}
    # The integrals of 2 - 2t, 1 and 2t from 0 to 1/2, times 1,000 documents.
    assert all(abs(first_half[s] - n) <= 1 for s, n in {"s0": 750, "s1": 500, "s2": 250}.items())


def test_empty_tables_and_texts(spark, empty):
    target = spark.createDataFrame([], "text string")
    assert [f.count() for f in (resampling.resample(empty, target), infilling.fill_in_middle(empty), mixing.schedule(empty),
                                mixing.training_order(mixing.schedule(empty)))] == [0] * 4
    blank = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert {(r.size, r.taken, r.target) for r in mixing.schedule(blank).collect()} == {(0, 0, 0.0)}
    assert {(r.n_features, r.weight, r.rank) for r in resampling.resample(blank, target).collect()} == {(0, 0, None)}
