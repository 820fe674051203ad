"""Words and word shingles of UTF-8 text, hashed to 64 bits.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is how :meth:`bytes.split` divides them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_digest

SHINGLE_WORDS = 5
TEXTS_AT_ONCE = 256
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few texts, as Python copies of a whole batch
    can be large."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, words)), ">u8").astype(np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def shingles(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles, A-Z lower-cased.

    A text with fewer words is one shingle of all its words; null and
    wordless texts have none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    word = hashes(words)
    width = min(width, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, np.uint64)
    for k in range(width):
        joined = joined * _FACTOR + word[k : k + count]
    return np.unique(mixed(joined))


# Every byte has a value of its own; A-Z have those of a-z.
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BASE = 0x9E3779B97F4A7C15
_WORDS_AT_ONCE = 1 << 14


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a fixed odd number and of its inverse, modulo 2 ** 64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(length, base, np.uint64)]) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def words_of_lines(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``text``, A-Z lower-cased, and the number of words
    in each of its lines.

    A word's hash is a polynomial of its bytes, taken from running sums, so no
    word becomes a Python object.
    """
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACES[raw], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    found = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        part = slice(at, at + _WORDS_AT_ONCE)
        first, last = starts[at], ends[part][-1]
        up, down = _powers(1 << int(last - first).bit_length())
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_VALUES[raw[first:last]] * up[: last - first], out=sums[1:])
        found[part] = (sums[ends[part] - first] - sums[starts[part] - first]) * down[starts[part] - first]
    breaks = np.searchsorted(starts, np.flatnonzero(raw == ord("\n")))
    return mixed(found), np.diff(breaks, prepend=0, append=len(starts))
