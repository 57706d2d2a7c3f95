"""Sets of word shingles and their MinHash sketches, computed with numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text
with fewer words than a shingle has its whole word sequence as the only one.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
SKETCH = 64
BLOCK = 1 << 14

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_FACTORS = np.random.default_rng(11).integers(1 << 62, size=SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next text."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


def polynomial_hashes(data: bytes, starts: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of the `width` bytes from each start, equal for equal strings."""
    values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[starts + width] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words wherever they stand."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def shingle_set(text: str, size: int) -> np.ndarray:
    """The sorted distinct hashes of the text's shingles."""
    w = word_hashes(text)
    width = min(size, len(w))
    if not width:
        return w
    total = np.zeros(len(w) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + w[k:k + len(total)]
    return np.unique(mix(total))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """`SKETCH` minwise tokens of a non-empty set."""
    least = np.full(SKETCH, (1 << 64) - 1, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        part = shingles[at:at + BLOCK]
        least = np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1))
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def exact_set(text: str, size: int) -> set[tuple[bytes, ...]]:
    """The shingles themselves, for confirming a link."""
    w = words(text)
    return set(zip(*(w[k:] for k in range(size)), strict=False)) if len(w) >= size else {tuple(w)} if w else set()
