"""Words of whole Arrow batches as 64-bit hashes, computed on the UTF-8 bytes with numpy.

A word is a run of digits, letters and characters outside ASCII; A-Z count as a-z. Bytes of
characters outside ASCII are all 0x80 or above, so the rule can be applied byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quire.functions.shipping import ship_by_value

ship_by_value(__name__)

#: Texts are hashed in runs of about this many bytes, so that the work stays in the CPU's cache.
RUN_BYTES = 1 << 18

_PRIME = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def word_bytes() -> np.ndarray:
    """For each byte its value within a word (upper case folded), or 0 where it separates words."""
    table = np.zeros(256, np.uint8)
    for first, last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[first:last + 1] = np.arange(first, last + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


_WORD_BYTES = word_bytes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and their inverses, for at least ``n`` positions."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, RUN_BYTES + 1)
        inverse = pow(_PRIME, -1, 1 << 64)
        for name, base in (("up", _PRIME), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts' bytes in runs of whole texts: (bytes, offsets of the texts and the end).

    A null counts as an empty text. A run is longer than ``run_bytes`` only for a single text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = _WORD_BYTES,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in one run, and where each text's words begin.

    The last array has one entry for each text and one for the end, as ``offsets`` has.
    """
    value = table[data]
    inside = np.zeros(len(value) + 2, bool)
    inside[1:-1] = value != 0
    starts = inside[1:-1] & ~inside[:-2]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(value))]
    starts[borders] = inside[1:-1][borders]
    starts = np.flatnonzero(starts)
    ends = inside[1:-1] & ~inside[2:]
    before = borders - 1
    ends[before] = inside[1:-1][before]
    ends = np.flatnonzero(ends) + 1
    up, down = powers(len(value) + 1)
    sums = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(value * up[:len(value)], dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, by the place of its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total *= np.uint64(_PRIME)
        total += hashes[k:k + count]
    return mix(total)


def windows_at(hashes: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """The same hashes for the given first words only."""
    total = np.zeros(len(firsts), np.uint64)
    for k in range(size):
        total *= np.uint64(_PRIME)
        total += hashes[firsts + k]
    return mix(total)
