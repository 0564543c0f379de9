"""Words of whole Arrow text columns as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. In UTF-8 those bytes never occur inside another
character, so words can be cut on bytes without decoding. Nulls read as empty
texts. Everything here works on one bounded slice of a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
#: For work that needs some hundred times a text's size.
SMALL_SLICE = 1 << 20
SLICE_ROWS = 1 << 15

#: Spans longer than this are hashed one by one, each in one pass.
LONG_SPAN = 2048

_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most SLICE_ROWS rows and, unless one row alone
    is larger, ``size`` bytes of ``column``."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + size, "right"))
        stop = min(max(stop, start + 1), start + SLICE_ROWS, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, followed by eight zero bytes, and the offsets
    of its texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    out = np.zeros(last - first + 8, np.uint8)
    if last > first:
        out[:-8] = np.frombuffer(data, np.uint8)[first:last]
    return out, offsets - first


@dataclass
class Words:
    """``data`` holds the texts' bytes; word ``i`` is ``data[starts[i]:ends[i]]``
    and text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.per_text)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, eight bytes at a time; eight
    more bytes must follow the last."""
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64))
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    for n in np.flatnonzero(sizes > LONG_SPAN):
        parts = eight[starts[n] : ends[n] : 8].copy()
        parts[-1] &= _FIRST_BYTES[(sizes[n] - 1) % 8 + 1]
        out[n] ^= np.bitwise_xor.reduce(mix(parts ^ mix(np.arange(len(parts), dtype=np.uint64))))
    spans = np.flatnonzero(sizes <= LONG_SPAN)
    at, left = starts[spans], sizes[spans]
    while len(spans):
        out[spans] = mix(out[spans] ^ (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        spans, at, left = spans[more], at[more] + 8, left[more] - 8
    return out


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; ``lower`` turns A-Z into a-z first."""
    data, offsets = utf8(texts)
    if lower:
        data = _LOWER[data]
    inside = _IN_WORD[data]
    inside[-8:] = False
    # A word begins where the byte before is outside a word or in another text.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    begins[full] = inside[full]
    last = full[1:] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finalizer)."""
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``width`` words that lies in one text: the index of its
    first word, and its hash."""
    counts = np.diff(bounds)
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    left = np.repeat(bounds[1:], counts)[:n] - np.arange(n)
    at = np.flatnonzero(left >= width)
    with np.errstate(over="ignore"):
        out = hashes[at]
        for k in range(1, width):
            out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[at + k]
    return at, mix(out)
