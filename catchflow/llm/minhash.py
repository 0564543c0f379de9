"""Word-shingle sets and their one-permutation minhash signatures.

One permutation: a single hash per shingle is cut into a bin number and a
value, and each bin keeps its smallest value. Densification is the optimal
kind: every empty bin has its own random order of donor bins and takes the
value of the first one that is filled, so equal sets get equal signatures and
bins agree with a chance equal to the sets' similarity, however few shingles
a text has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from catchflow.llm.words import mix, split_words, windows

SHINGLE_WORDS = 5
BINS = 128
BANDS = 32
#: Shingle hashes keep 48 bits, so that a text's number fits above them.
HASH_BITS = 48
_EMPTY = np.uint64(2**64 - 1)
_DONORS = np.array([np.random.default_rng(1000 + b).permutation(np.delete(np.arange(BINS), b)) for b in range(BINS)])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts, one after the other, and
    the bounds of each text's share. A text with fewer words than a shingle has
    one shingle, its whole sequence; a text without words has none."""
    words = split_words(texts, lower=True)
    hashes, counts = words.hashes(), words.per_text
    at, shingles = windows(hashes, words.bounds, SHINGLE_WORDS)
    owner = words.text_of_word[at]
    parts, owners = [shingles], [owner]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        if len(short):
            whole = hashes[words.bounds[short]]
            with np.errstate(over="ignore"):
                for k in range(1, n):
                    whole = whole * np.uint64(0xD6E8FEB86659FD93) + hashes[words.bounds[short] + k]
            parts.append(mix(whole ^ np.uint64(n)))
            owners.append(short)
    shingles, owner = np.concatenate(parts), np.concatenate(owners).astype(np.uint64)
    keys = np.sort((owner << np.uint64(HASH_BITS)) | (shingles >> np.uint64(64 - HASH_BITS)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of BINS values per text; rows of empty sets hold one constant."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bins = (sets >> np.uint64(HASH_BITS - BINS.bit_length() + 1)).astype(np.int64)
    cell = texts * BINS + bins
    # Sets are sorted, so the first shingle of a cell is its smallest.
    first = np.concatenate(([True], cell[1:] != cell[:-1])) if len(cell) else np.empty(0, bool)
    raw = np.full((len(bounds) - 1) * BINS, _EMPTY)
    raw[cell[first]] = sets[first]
    out = raw.copy()
    hollow = np.flatnonzero((out == _EMPTY) & np.repeat(np.diff(bounds) > 0, BINS))
    for turn in range(BINS - 1):
        if not len(hollow):
            break
        row, own = hollow // BINS, hollow % BINS
        out[hollow] = raw[row * BINS + _DONORS[own, turn]]
        hollow = hollow[out[hollow] == _EMPTY]
    return out.reshape(-1, BINS)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per text and band; texts share a key when all of the band's bins
    agree."""
    rows = values.reshape(len(values), BANDS, BINS // BANDS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(rows.shape[2]):
        key = mix(key ^ rows[:, :, k])
    return key.view(np.int64)
