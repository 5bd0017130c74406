"""Words of a text and 64-bit hashes of words and word sequences.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return), which is
also how ``bytes.split()`` cuts. Texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: A word, for Spark's and Java's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow_powers(length: int) -> None:
    global _powers, _inverse_powers
    if length > len(_powers):
        size = max(length, 2 * len(_powers), 1 << 16)
        for base, name in ((_BASE, "_powers"), (_BASE_INVERSE, "_inverse_powers")):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)


def _word_edges(codes: np.ndarray) -> np.ndarray:
    """Start and end of every word in turn."""
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[codes]
    return np.flatnonzero(np.diff(inside))


def word_starts(text: bytes) -> np.ndarray:
    """The byte at which each word of ``text`` starts."""
    return _word_edges(np.frombuffer(text, np.uint8))[0::2]


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order."""
    codes = np.frombuffer(text, np.uint8)
    edges = _word_edges(codes)
    starts, ends = edges[0::2], edges[1::2]
    _grow_powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * _powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts])


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words; none if there are fewer."""
    count = len(hashes) - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(width):
        total = total * _BASE + hashes[offset : offset + count]
    return mix(total)


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of the lower-cased text.

    Only A-Z are lower-cased. A text with fewer words is one shingle; a text
    without words has none.
    """
    hashes = word_hashes(text.lower())
    return np.unique(sequence_hashes(hashes, min(width, max(len(hashes), 1))))


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]
