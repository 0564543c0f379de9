"""Statistics of whole texts that tell prose from junk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from catchflow.llm.words import mix, span_hashes, split_words, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares and sizes that the quality model reads, with the direction in which
#: each may move the verdict: -1, more of it never makes a text better.
FEATURES = {
    "repeated_words": -1, "symbols": -1, "repeated_lines": -1, "word_length": 0, "capitals": 0, "digits": 0,
    "marks": 0, "line_length": 0, "distinct_words": 0, "length": 0,
}

_SYMBOL, _CAPITAL, _DIGIT, _MARK = (np.isin(np.arange(256), list(c)) for c in (b"#*$%&|<>", range(65, 91), range(48, 58), b"!?\"(){}[]=/\\_~^+@"))


def text_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """COUNTS and FEATURES of each text, one row a text."""
    words = split_words(texts)
    data, offsets, n_words = words.data, words.offsets, words.per_text
    size, n = len(data) - 8, len(texts)

    def per_text(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marked)))
        return total[offsets[1:]] - total[offsets[:-1]]

    body = data[:size]
    leads = np.concatenate(([0], np.cumsum((body & 0xC0) != 0x80)))
    letters = np.concatenate(([0], np.cumsum(leads[words.ends] - leads[words.starts])))[words.bounds]
    word_chars = np.diff(letters)
    n_symbols = per_text(_SYMBOL[body])

    hashes, owner = words.hashes(), words.text_of_word
    at, triples = windows(hashes, words.bounds, 3)
    repeated = np.zeros(len(hashes) + 1, bool)
    found = at[_count_of(triples, owner[at]) > 1]
    for k in range(3):
        repeated[found + k] = True
    n_repeat = np.bincount(owner[repeated[:-1]], minlength=n)

    # Lines end at line feeds and at the ends of texts; only those with a word count.
    feeds = np.flatnonzero(body == 0x0A)
    line_ends = np.sort(np.concatenate((feeds, offsets[1:])))
    line_starts = np.sort(np.concatenate((feeds + 1, offsets[:-1])))
    full = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    marks = mix(span_hashes(data, line_starts, line_ends) ^ mix(line_owner.astype(np.uint64)))
    n_lines = np.bincount(line_owner, minlength=n)
    n_dup = n_lines - np.bincount(line_owner[np.unique(marks, return_index=True)[1]], minlength=n)
    distinct = np.bincount(owner[np.unique(mix(hashes ^ mix(owner.astype(np.uint64))), return_index=True)[1]], minlength=n)

    counts = np.stack([n_words, word_chars, n_symbols, n_dup, n_repeat], 1)
    w, c = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = [
        n_repeat / w, n_symbols / c, n_dup / np.maximum(n_lines, 1), word_chars / w, per_text(_CAPITAL[body]) / c,
        per_text(_DIGIT[body]) / c, per_text(_MARK[body]) / c, n_words / np.maximum(n_lines, 1),
        distinct / w, np.log1p(n_words),
    ]
    return counts, np.stack(features, 1)


def _count_of(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each value occurs with its owner."""
    _, which, counts = np.unique(mix(values ^ mix(owner.astype(np.uint64))), return_inverse=True, return_counts=True)
    return counts[which]
