"""Vectorised word and shingle hashing over whole texts.

Texts are handled as UTF-8 bytes in one concatenated buffer, so numpy works on many documents
at once. Words are runs of bytes other than ASCII white space. All hashes are 64 bits wide and
depend on the content alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept between calls."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of a byte buffer, one longer than the buffer."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, "base", len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, the same wherever the span stands."""
    return mix((sums[ends] - sums[starts]) * _power(_UNBASE, "unbase", len(sums))[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a byte buffer."""
    space = np.ones(len(data) + 2, bool)
    np.take(IS_SPACE, data, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def batches(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into runs of whole texts of about ``max_bytes``.

    Yields ``(first, last, data, offsets)``: rows ``first`` to ``last`` (exclusive), their bytes
    and the start of each text in them, with the end of the last one. Nulls are empty texts.
    A text longer than ``max_bytes`` makes a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """The words of a run of texts.

    ``data`` holds the texts with a space behind each, so no word spans two; ``starts`` and ``ends``
    delimit the words in it, ``hashes`` are their 64-bit hashes and ``first`` is the index of the
    first word of each text, one entry longer than the texts.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = np.full(len(data) + len(offsets), 32, np.uint8)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self.data[np.arange(len(data)) + row] = data
        self.starts, self.ends = word_spans(self.data)
        self.hashes = span_hashes(prefix_hashes(self.data), self.starts, self.ends)
        self.first = np.searchsorted(self.starts, offsets + np.arange(len(offsets)))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text, A-Z in lower case.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    found = Words(np.take(LOWER, data), offsets)
    words, first = found.hashes, found.first
    grams = words[: max(len(words) - width + 1, 0)].copy()
    for k in range(1, width):
        grams = grams * _BASE + words[k : k + len(grams)]
    grams = mix(grams)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            own = np.sort(grams[a : b - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            short = np.array([b - a], np.uint64)
            for word in words[a:b]:
                short = short * _BASE + word
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)
