"""Finding credentials in texts, with a random forest that removes false positives.

Candidates are long unbroken tokens and all values assigned to a credential's
name, which may be short and hold any character.  The forest judges it by its length,
how unusual its character transitions are for the corpus, how much of it is made
of the corpus's common words, its path separators and the words around it.  It
is trained on labelled findings: a table with the columns of `candidates` and a
`label`.  Where no reviewed findings exist, `label_by_format` labels those whose
form leaves no doubt, and `made_examples` adds checksums, UUIDs, paths and web
addresses as well as credentials, each set into text of the corpus: digits alone
do not make a secret.

The word counts behind transitions and coverage cover all documents; only the
`COMMON_WORDS` most frequent words leave Spark.  The forest is fitted on at most
`TRAINING_FINDINGS` findings, chosen by hash.

Defined results: null and empty texts hold nothing; if reviewed findings are
given but all of one kind, every candidate in a credential's form counts as
found.  Masking judges every row by its own text, with or without `doc_id`.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import map_batches, share_package, texts, words_of
from filmlake.llm.forest import fit_forest, likelihood
from filmlake.session import work_dir

LONG = 20
# An equals sign ends a token, unless it pads the end.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{18,}(?:={1,2}(?![A-Za-z0-9+/_.=-]))?")
NAMES = "token|secret|password|passwd|api_?key|access_?key|private_?key|credential|auth"
# A quoted value ends at its quote, any other at a blank, quote, comma or semicolon.
ASSIGNED = re.compile(rf"(?:{NAMES})\w{{0,40}}[\"']?\s{{0,8}}[=:]\s{{0,8}}"
                      r"""(?:"([^"\n]{6,})"|'([^'\n]{6,})'|["']?([^\s"',;]{6,}))""", re.IGNORECASE)
# Openings of well-known credential formats.
PREFIXES = "AKIA|ASIA|ghp_|gho_|ghs_|github_pat_|glpat-|xox[abp]-|sk_live_|eyJ"
OPENING = re.compile(PREFIXES)
NAMED_BEFORE = re.compile(rf"(?:{NAMES})\w*[\"']?\s*[=:]\s*[\"']?$", re.IGNORECASE)
AROUND = 40
COMMON_WORDS = 5000
TRAINING_FINDINGS = 20_000
NEIGHBOUR_SLOTS = 16
SECRET_FROM = 0.5
MASK = "[SECRET]"

FINDING = "doc_id long, start int, end int, value string, before string, after string"


def places(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text, in order and apart from each other."""
    assigned = [m.span(m.lastindex) for m in ASSIGNED.finditer(text)]
    found, at = [], 0
    for start, end in (m.span() for m in TOKEN.finditer(text)):
        while at < len(assigned) and assigned[at][1] <= start:
            at += 1
        if end - start >= LONG and (at == len(assigned) or end <= assigned[at][0]):
            found.append((start, end))
    return sorted(assigned + found)


def candidates(documents: DataFrame) -> DataFrame:
    """Long tokens and assigned values with their place (in characters) and the text around them."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, start, end, text[start:end], text[max(0, start - AROUND):start], text[end:end + AROUND])
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True) for start, end in places(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "value", "before", "after"])

    return map_batches(texts(documents), find, FINDING)


def in_credential_form() -> Column:
    """A known opening, or an unbroken value with digits or symbols that is assigned to a credential's name."""
    return F.col("value").rlike(f"^(?:{PREFIXES})") | (
        F.col("value").rlike(r"^\S*[0-9!@#$%^&*+~?]\S*$")
        & F.lower("before").rlike(rf"(?:{NAMES})\w*[\"']?\s*(?:=|:)\s*[\"']?$"))


def label_by_format(found: DataFrame) -> DataFrame:
    """Findings whose form decides: credentials (1), and plain words without any digit (0)."""
    plain = ~F.col("value").rlike("[0-9]") & ~in_credential_form()
    return found.withColumn("label", F.when(in_credential_form(), 1).when(plain, 0)).filter("label is not null")


def made_examples(found: DataFrame) -> DataFrame:
    """Harmless values (0) and credentials (1), invented from a hash of each finding and put in its place."""
    code = F.sha2(F.concat_ws(" ", "value", "before"), 256)
    free = F.regexp_replace("before", rf"(?i)(?:{NAMES})\w*[\"']?\s*[=:]?\s*[\"']?$", "")
    word = F.lower(F.coalesce(F.nullif(F.regexp_extract("after", "[A-Za-z]{3,}", 0), F.lit("")), F.lit("index")))
    mixed = F.translate(F.base64(F.unhex(code)), "+/=", "xyz")

    def part(start: int, length: int) -> Column:
        return F.substring(code, start, length)

    def one_of(*leads: str) -> Column:
        return F.concat(free, F.get(F.array(*map(F.lit, leads)), F.pmod(F.xxhash64(code), F.lit(len(leads))).cast("int")))

    labels = ("", "commit ", "sha256: ", 'checksum = "', "id=", "(", "see ")
    names = ('token = "', "API_KEY=", "password: ", 'secret: "', "auth_token = ")
    uuid = F.concat_ws("-", part(1, 8), part(9, 4), part(13, 4), part(17, 4), part(21, 12))
    address = F.concat(F.lit("//www."), word, F.lit(".example/2024/05/"), word, F.lit("-"), part(3, 6), F.lit(".html"))
    file = F.concat(F.lit("/usr/share/"), word, F.lit("-1.2.3/"), word, F.lit("_2024.txt"))
    made = [(part(1, 40), 0, one_of(*labels)), (part(5, 32), 0, one_of(*labels)), (code, 0, one_of(*labels)), (uuid, 0, one_of(*labels)),
            (address, 0, F.concat(free, F.lit("https:"))), (file, 0, free), (part(1, 40), 1, one_of(*names)), (mixed, 1, one_of(*names)),
            (F.substring(mixed, 1, 12), 1, one_of(*names)), (F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)), 1, free),
            (F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16))), 1, free)]
    rows = F.array(*[F.struct(value.alias("value"), before.alias("before"), F.lit(label).alias("label")) for value, label, before in made])
    return found.select("doc_id", "start", "end", "after", F.explode(rows).alias("made")).select(
        "doc_id", "start", "end", "made.value", "made.before", "after", "made.label")


def common_words(documents: DataFrame, n: int = COMMON_WORDS) -> dict[str, int]:
    """The `n` most frequent words of all documents with their counts.

    The numbers of words by power of two of their count tell below which count no
    word can be among them, so that few more than `n` words are sorted.
    """
    path = work_dir(documents.sparkSession, "word-counts")
    texts(documents).select(F.explode(words_of(F.lower("text"))).alias("word")).groupBy("word").count().write.parquet(path)
    counted = documents.sparkSession.read.parquet(path)
    power, held = 0, 0
    for power, words in sorted(counted.groupBy(F.length(F.bin("count"))).count().collect(), reverse=True):
        held += words
        if held >= n:
            break
    frequent = counted.filter(F.length(F.bin("count")) >= power)
    return {r["word"]: r["count"] for r in frequent.orderBy(F.desc("count"), "word").limit(n).collect()}


# Both take a value, the text before it and the text after it.
Features = Callable[[str, str, str], list[float]]
Judge = Callable[[str, str, str], float]


def feature_reader(words: dict[str, int]) -> Features:
    """What the forest reads of a value and the text before and after it."""
    pairs, firsts = Counter(), Counter()
    for word, n in words.items():
        for a, b in zip(word, word[1:], strict=False):
            pairs[a + b] += n
            firsts[a] += n
    surprise = {p: math.log((firsts[p[0]] + 40) / (n + 1)) for p, n in pairs.items()}
    known = {w for w in words if 3 <= len(w) <= 12 and w.isalpha()}

    def covered(value: str) -> float:
        at = total = 0
        while at < len(value):
            size = next((n for n in range(12, 2, -1) if value[at:at + n] in known), 0)
            total += size
            at += size or 1
        return total / len(value)

    def features(value: str, before: str, after: str) -> list[float]:
        low, n = value.lower(), len(value)
        near = [0.0] * NEIGHBOUR_SLOTS
        for word in re.findall(r"[a-z_]+", before.lower())[-3:] + re.findall(r"[a-z_]+", after.lower())[:2]:
            near[sum(word.encode()) * 31 % NEIGHBOUR_SLOTS] = 1.0
        shares = [c / n for c in Counter(value).values()]
        return [float(n), sum(surprise.get(low[i:i + 2], 6.0) for i in range(n - 1)) / n, covered(low),
                float(value.count("/") + value.count(".")), sum(c.isdigit() for c in value) / n,
                -sum(p * math.log(p) for p in shares), float(before.rstrip()[-1:] in ("=", ":", '"', "'")),
                float(NAMED_BEFORE.search(before) is not None), float(OPENING.match(value) is not None), *near]

    return features


def train(documents: DataFrame, found: DataFrame, labelled: DataFrame | None) -> Judge | None:
    """A function that scores findings from 0 to 1; None where the given labels are all of one kind."""
    chosen = [F.xxhash64("doc_id", "start", "value")]
    columns = [*found.columns, F.col("label").cast("int").alias("label")]
    if labelled is None:
        made = made_examples(found.orderBy(*chosen).limit(TRAINING_FINDINGS // 40))
        sample = label_by_format(found).select(*columns).orderBy(*chosen).limit(TRAINING_FINDINGS // 2).unionByName(made.select(*columns))
    else:
        sample = labelled.select(*columns).dropna(subset=["label"]).orderBy(*chosen).limit(TRAINING_FINDINGS)
    rows = sample.orderBy(*chosen, "before", "label").select("value", "before", "after", "label").collect()
    if labelled is not None and len({r["label"] for r in rows}) < 2:
        return None
    features = feature_reader(common_words(documents))
    forest = fit_forest(np.array([features(*r[:3]) for r in rows]), np.array([r["label"] for r in rows], float)) if rows else []
    return lambda value, before, after: likelihood(forest, features(value, before, after))


def _candidates_and_judge(documents: DataFrame, labelled: DataFrame | None) -> tuple[DataFrame, Judge | None]:
    path = work_dir(documents.sparkSession, "secret-candidates")
    candidates(documents).write.parquet(path)
    found = documents.sparkSession.read.parquet(path)
    return found, train(documents, found, labelled)


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """`doc_id`, `start`, `end` and `score` of every credential found; `end` is exclusive."""
    found, score = _candidates_and_judge(documents, labelled)
    if score is None:
        return found.filter(in_credential_form()).select("doc_id", "start", "end", F.lit(1.0).alias("score"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = batch[["doc_id", "start", "end"]].assign(
                score=[score(*row) for row in zip(batch["value"], batch["before"], batch["after"], strict=True)])
            yield scored[scored["score"] >= SECRET_FROM]

    return map_batches(found, judge, "doc_id long, start int, end int, score double")


def _by_form(value: str, before: str, after: str) -> float:
    """The rule of `in_credential_form` for a single finding."""
    unbroken = re.fullmatch(r"\S*[0-9!@#$%^&*+~?]\S*", value)
    return float(bool(OPENING.match(value) or unbroken and NAMED_BEFORE.search(before)))


def mask_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents with every credential replaced by `MASK`; other columns stay as they are.

    Each row's own text is searched again, so no row depends on its id.
    """
    score = _candidates_and_judge(documents, labelled)[1] or _by_form

    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end in places(text or ""):
            if score(text[start:end], text[max(0, start - AROUND):start], text[end:end + AROUND]) >= SECRET_FROM:
                parts += [text[at:start], MASK]
                at = end
        return "".join([*parts, text[at:]]) if parts else text

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            changed = pa.array([masked(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), changed)

    share_package(documents.sparkSession)
    return documents.mapInArrow(mask, documents.schema)
