"""Fill-in-the-middle training texts: a document's middle is moved behind its end.

A text is cut into units, runs of ASCII letters or any other single character,
and two cuts between units part it into prefix, middle and suffix.  The parts
are written with a marker before each, suffix behind prefix (`psm`) or before
it (`spm`), so that a model reading on learns to fill the gap.  Cuts and form
come from a hash of the document's id: a rerun gives the same texts.

The place of a cut is found without listing a text's units.  Fixed blocks of
the text are counted once; a Fenwick tree over their counts leads to the block
of the cut, and only that block is searched unit by unit.

Defined results: a null text counts as empty; an empty text and one that holds
a marker stay `plain`; every repeated row is transformed alike; rows without
`doc_id` share the cuts of an empty id.  Texts of any length need little more
memory than the text itself.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import map_batches, texts

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARKER = re.compile("<[PSM]>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
BLOCK = 1024

TRANSFORMED = "doc_id string, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Infilling:
    """How many texts are transformed, and how many of those put the suffix first."""

    seed: int = 1
    transformed_percent: int = 90
    suffix_first_percent: int = 20


class UnitIndex:
    """Finds the character at which any unit of a text starts."""

    def __init__(self, text: str, block: int = BLOCK):
        self.text = text
        self.starts = [0]
        for at in range(block, len(text), block):
            self.starts.append(self._boundary(at) if at > self.starts[-1] else self.starts[-1])
        self.starts.append(len(text))
        # Node i sums up the (units, characters) of the i & -i blocks that end with block i.
        self.tree = [(0, 0)] * len(self.starts)
        for i, (start, end) in enumerate(zip(self.starts, self.starts[1:], strict=False), 1):
            units, chars = len(UNIT.findall(text, start, end)), end - start
            below = 1
            while below < i & -i:
                units, chars = units + self.tree[i - below][0], chars + self.tree[i - below][1]
                below *= 2
            self.tree[i] = (units, chars)
        self.units = self._units()

    def _boundary(self, at: int) -> int:
        """The first unit boundary from `at` on, so that no unit is in two blocks."""
        inside = UNIT.fullmatch(self.text, at - 1, at + 1)
        return UNIT.match(self.text, at).end() if inside else at

    def _units(self) -> int:
        i, total = len(self.tree) - 1, 0
        while i:
            total += self.tree[i][0]
            i -= i & -i
        return total

    def place(self, unit: int) -> int:
        """Characters before unit number `unit`, counted from 0; the length of the text for its number of units."""
        node, char, left = 0, 0, unit
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if node + step < len(self.tree) and self.tree[node + step][0] <= left:
                node += step
                left -= self.tree[node][0]
                char += self.tree[node][1]
            step //= 2
        for _ in range(left):
            char = UNIT.match(self.text, char).end()
        return char


def transform(doc_id: str | None, text: str, rule: Infilling) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the transformed text."""
    index = UnitIndex(text)
    n = index.units
    key = f"{rule.seed}:{doc_id or ''}"
    h1, h2, h3, h4 = struct.unpack(">4I", hashlib.sha256(key.encode()).digest()[:16])
    if not text or ANY_MARKER.search(text) or h3 % 100 >= rule.transformed_percent:
        return n, PLAIN, None, None, text
    first, second = (index.place(unit) for unit in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    if h4 % 100 < rule.suffix_first_percent:
        return n, SUFFIX_FIRST, first, second - first, suffix + prefix + middle
    return n, PREFIX_FIRST, first, second - first, prefix + suffix + middle


def fill_in_middle(documents: DataFrame, rule: Infilling = Infilling()) -> DataFrame:
    """Per document its units `n`, `form`, `prefix_chars`, `middle_chars` and the training text `output`."""
    names = [field.split()[0] for field in TRANSFORMED.split(", ")]

    def transform_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *transform(i, text, rule)) for i, text in zip(batch["doc_id"], batch["text"], strict=True)]
            yield pd.DataFrame(rows, columns=names).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    # Ids travel as text: next to a missing one, pandas would round them.
    keyed = texts(documents).withColumn("doc_id", F.col("doc_id").cast("string"))
    return map_batches(keyed, transform_all, TRANSFORMED).withColumn("doc_id", F.col("doc_id").cast("long"))


def restored(form: Column, output: Column) -> Column:
    """The original text.  No part holds a marker, so the markers alone tell the parts."""
    parts = F.split(output, ANY_MARKER.pattern)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (F.when(form == PREFIX_FIRST, F.concat(first, middle, second))
            .when(form == SUFFIX_FIRST, F.concat(second, middle, first)).otherwise(output))
