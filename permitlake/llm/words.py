"""Words of a text and 64-bit hashes of words and word sequences, for whole Arrow batches at once.

A word is a longest run of characters outside ``[\\x20\\x09-\\x0D]``. Hashes are polynomials modulo
2**64 over the bytes (or over word hashes), read off prefix sums, so that any run of bytes or words
costs a few array operations and no Python loop touches a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
#: Bytes hashed at once: each takes some 50 bytes of memory meanwhile.
PIECE_BYTES = 1 << 17
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n; grown by doubling and kept for the process."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        size = max(1024, 1 << (n - 1).bit_length())
        kept = np.ones(size, dtype=np.uint64)
        kept[1:] = np.uint64(base)
        _powers[base] = kept = np.multiply.accumulate(kept)
    return kept[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits (a bijection on 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``values[start:end]``, equal for equal runs wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers_of(_BASE, len(values)), out=sums[1:])
    runs = (sums[ends] - sums[starts]) * powers_of(_INVERSE, len(values) + 1)[starts]
    return mix(runs + (ends - starts).astype(np.uint64))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                limit: int = SLICE_BYTES, rows: int = 20_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a batch into runs of at most ``rows`` whole rows with about ``limit`` bytes of text.

    Yields first row, row after the last, the UTF-8 bytes and each row's offset in them. NULL texts
    count as empty; a row longer than the limit makes a slice of its own.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + rows)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's range in them (as offsets)."""
    space = SPACE[data]
    before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = True
    after[offsets[1:][filled] - 1] = True
    starts = np.flatnonzero(~space & before)
    return starts, np.flatnonzero(~space & after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and each row's range in them; ``lower`` folds A-Z first."""
    starts, ends, rows = word_bounds(data, offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + PIECE_BYTES, "right")))
        piece = data[at:ends[last - 1]]
        hashes[first:last] = run_hashes(_BYTE_VALUES[LOWER[piece] if lower else piece], starts[first:last] - at, ends[first:last] - at)
        first = last
    return hashes, rows


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every element, given each row's range."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
