"""What the secret scan leaves alone, on texts made up for the test; none of the credentials is real."""

import hashlib
import random
import uuid
from collections import Counter

import pytest

from filmlake.llm import secret_scan


@pytest.fixture(scope="module")
def texts():
    """(kind, value, text) with a value of each kind set into plain words."""
    r = random.Random(21)
    words = "the river town market gives winter bread under old stone bridge while people walk home singing songs about rain".split()

    def around(value, lead=""):
        return f"{' '.join(r.choices(words, k=14))} {lead}{value} {' '.join(r.choices(words, k=12))}"

    rows = []
    for i in range(30):
        code = hashlib.sha1(f"x{i}".encode()).hexdigest()
        kinds = {"checksum": (code, r.choice(["", "sha1: ", "checksum "])), "uuid": (str(uuid.UUID(code[:32])), r.choice(["", "id "])),
                 "address": (f"https://www.{r.choice(words)}.example/2024/0{i % 9 + 1}/{r.choice(words)}-{i}.html", ""),
                 "path": (f"/usr/lib/{r.choice(words)}-{i}.2/{r.choice(words)}_{r.choice(words)}.so", ""),
                 "assigned": (code[::-1], r.choice(["api_key = ", "token: ", "DB_PASSWORD="])), "opening": (f"ghp_{code[:36]}", "")}
        rows += [(kind, value, around(value, lead)) for kind, (value, lead) in kinds.items()]
    return rows


def test_harmless_values_stay_and_secrets_go(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, (_, _, t) in enumerate(texts)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    found = {r.doc_id for r in secret_scan.find_secrets(docs).collect()}
    assert found == {i for i, (_, _, t) in enumerate(texts) if masked[i] != t}
    changed = {}
    for i, (kind, value, text) in enumerate(texts):
        changed.setdefault(kind, []).append(masked[i] != text)
        assert masked[i] in (text, text.replace(value, secret_scan.MASK)) or kind == "address"
    shares = {kind: sum(c) / len(c) for kind, c in changed.items()}
    assert all(shares[k] <= 0.1 for k in ("checksum", "uuid", "address", "path")), shares
    assert all(shares[k] >= 0.95 for k in ("assigned", "opening")), shares


def test_every_row_is_masked_by_its_own_text(spark):
    secret = hashlib.sha1(b"made up").hexdigest()
    rows = [(None, f"a token = \"{secret}\" b", 1), (7, f"longer words before token = \"{secret}\"", 2), (7, "no secret here at all", 3),
            (7, None, 4), ((1 << 53) + 1, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found_in int")
    got = {r.found_in: (r.doc_id, r.text) for r in secret_scan.mask_secrets(docs).collect()}
    assert got == {n: (i, t and t.replace(secret, secret_scan.MASK)) for i, t, n in rows}


@pytest.mark.parametrize("n", [1, 7, 40, 500])
def test_common_words_are_the_most_frequent(spark, n):
    r = random.Random(5)
    texts = [" ".join(f"w{int(r.paretovariate(0.6)) % 90}" for _ in range(50)) for _ in range(20)]
    counts = Counter(w for t in texts for w in t.split())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert list(secret_scan.common_words(docs, n).items()) == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:n]
