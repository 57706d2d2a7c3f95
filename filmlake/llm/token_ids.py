"""Token ids of whole texts, encoded by the `tokenizers` library once per distinct word.

Byte-pair merges never cross the start of a white-space run, so a text may be
cut there and each part encoded on its own.  Parts repeat, so their ids are kept
between texts and tasks in a cache of at most about `CACHED_PARTS` entries.  A new word
goes straight to the library's merge model, without the closing punctuation.  Texts
in which a cut could change the result, and tokenizer files of any other kind, are
encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np

CACHED_PARTS = 1_600_000
# White space other than blank and line feed: texts with any are encoded whole.
OTHER_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Stands where a text is cut; one of the characters above, so no text that is cut holds it.
CUT = "\x1f"
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
# What may be cut off the start of a part: a line feed before anything but white space, or a word.
# A character beyond Latin-1 after a word could belong to it.
HEAD = re.compile(rf"\n(?=[^ \n])| ?[{LETTERS}]++(?![^\x00-\xff])")


class Parts(dict[str, bytes]):
    """The ids of parts, encoded when first looked up."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.encode(part)
        return ids


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, without special tokens added."""

    def __init__(self, path: str, cached_parts: int = CACHED_PARTS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        before, model = spec["pre_tokenizer"] or {}, spec["model"]
        self.keeps_space = (spec["normalizer"] is None and before.get("type") == "ByteLevel"
                            and before.get("use_regex") and not before.get("add_prefix_space"))
        self.drops_space = model.get("end_of_word_suffix") == "</w>" and [
            n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        self.model = self.tokenizer.model
        if self.keeps_space or self.drops_space:
            # How the merge model spells each character of a word; ASCII letters stand for themselves.
            spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.spelling = {ord(c): "".join(piece for piece, _ in spell(c)) for c in " " + LETTERS}
            self.blank = self.spelling[ord(" ")]
            self.stored = [struct.pack("<I", i) for i in range(max(self.tokenizer.get_vocab().values(), default=-1) + 1)]
        self.cached_parts = cached_parts
        self.parts = Parts(self._part)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn."""
        for text in texts:
            if len(self.parts) > self.cached_parts:
                self.parts.clear()
            parts = self._split(text)
            yield self._whole(text) if parts is None else b"".join(map(self.parts.__getitem__, parts))

    def _split(self, text: str) -> list[str] | None:
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        if not self.keeps_space or OTHER_SPACE.search(text):
            return None
        marked = text.replace(" ", CUT + " ").replace("\n", CUT + "\n")
        return marked.replace(" " + CUT, " ").replace("\n" + CUT, "\n").split(CUT)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        head = HEAD.match(part)
        if not head:
            return self._whole(part)
        if head.end() < len(part):
            return self.parts[head[0]] + self.parts[part[head.end():]]
        if self.drops_space and part != (lower := part.lower()):
            return self.parts[lower]
        word = part.replace(" ", self.blank) if part.isascii() else part.translate(self.spelling)
        return b"".join([self.stored[token.id] for token in self.model.tokenize(word)])


@lru_cache(maxsize=2)
def encoder(path: str, cached_parts: int = CACHED_PARTS) -> Encoder:
    """The encoder of a vocabulary file, kept by the worker process for its next tasks."""
    return Encoder(path, cached_parts)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
