"""Words and shingles of whole Arrow string columns, computed with numpy.

Texts are compared by their words: maximal runs of ASCII letters, digits and
non-ASCII characters, in lower case.  Every function works on all texts of a
column at once; :func:`slices` cuts batches so that memory stays bounded by a
few megabytes of text, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.array(
    [pow(0xD1342543DE82EF95, k, 1 << 64) for k in range(1, 17)], dtype=_U64
)
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def slices(batch: pa.RecordBatch, *columns: str) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``SLICE_BYTES`` of text in these columns each."""
    if not batch.num_rows:
        return
    sizes = sum(
        pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns
    )
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        yield batch.slice(lo, hi - lo)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column's texts and the offsets between texts; a null
    text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> _U64(30))
    h = h * _U64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U64(27))
    h = h * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < size``."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES * 2), base, dtype=_U64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table)
    return table


def range_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``data[first:last]``; equal bytes have
    equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum((data.astype(_U64) + _U64(1)) * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    shift_back = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[last] - sums[first]) * shift_back[first])


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of each text in order, and for each text the
    offset of its first word (one more offset closes the last text)."""
    data, offsets = utf8(pc.utf8_lower(texts))
    if not len(data):
        return np.empty(0, _U64), np.zeros(len(texts) + 1, np.int64)
    inside = _WORD_BYTE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return range_hashes(data, first, last), np.searchsorted(first, offsets)


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int = 5
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words, the offset of each text's first
    run, and the index of each run's first word.  A text of fewer words has one
    run of all its words; a text without words has none."""
    count = np.diff(offsets)
    left = np.repeat(offsets[1:], count) - np.arange(len(hashes))
    total = hashes * _MULTIPLIERS[0]
    for j in range(1, size):
        if len(hashes) > j:
            total[:-j] += hashes[j:] * _MULTIPLIERS[j] * (left[:-j] > j)
    keep = left >= size
    short = (count > 0) & (count < size)
    keep[offsets[:-1][short]] = True
    runs = np.where(count == 0, 0, np.maximum(count - size + 1, 1))
    return mix(total[keep]), np.concatenate(([0], np.cumsum(runs))), np.flatnonzero(keep)
