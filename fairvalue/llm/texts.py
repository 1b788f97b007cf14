"""Texts of an Arrow batch as one run of bytes: slices, words and hashes in numpy.

Hashes are polynomial over the bytes, modulo 2**64, with a random value for
each byte and a final mix. Equal spans always have equal hashes; two different
spans share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
SPACES = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first n powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return [_powers[0][:n], _powers[1][:n]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, offsets, UTF-8 bytes) for runs of rows of about `limit` bytes.

    A longer text makes a run of its own. Null counts as empty.
    """
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which `span_hashes` takes the hash of any span."""
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray):
    """Words (runs of bytes for which is_word holds) with A-Z in lower case.

    Returns starts, ends, hashes, and for each text the number of its first
    word, with the total at the end. Words never cross texts.
    """
    inside = is_word[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges], finishes[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, span_hashes(prefix_sums(data, lower=True), starts, ends), np.searchsorted(starts, offsets)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every `width` consecutive words."""
    n = max(0, len(hashes) - width + 1)
    out = mix(hashes[:n] + np.uint64(width))
    for k in range(1, width):
        out = mix(out * np.uint64(3) + hashes[k:n + k])
    return out
