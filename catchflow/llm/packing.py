"""Packing documents into fixed-length token windows, by the sum-of-squares rule.

The rule keeps a level array: how many open windows are filled to each level.
A document goes to the level, or to a new window, that makes the sum of the
squared counts smallest. That keeps open windows spread over all levels, so
that sooner or later one of them fits exactly.

Each task packs the documents it reads, online and without a shuffle. When more
than MOST_OPEN windows are open, because their documents are too long to share
one, half of them are poured together, cutting documents where a window is full.
The same happens to all that are open at the end, so a task pads one window at
most. A very long document takes memory for its text and some 20 bytes a word.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.llm.memory import return_memory
from catchflow.llm.words import Words, slices, split_words

WINDOW = 2048
#: Open windows that a task holds, at most: 32 MB of ids.
MOST_OPEN = 4096
#: Distinct words whose ids a worker remembers.
REMEMBERED_WORDS = 1 << 21

_LETTER_OR_DIGIT = np.array([byte < 0x80 and chr(byte).isalnum() for byte in range(256)])
_SYMBOL = np.array([0x20 < byte < 0x7F for byte in range(256)]) & ~_LETTER_OR_DIGIT

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "doc_row long"
)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document, placed in a window.

    ``docs`` has doc_id and text; null texts count as empty. ``tokenizer`` is a
    tokenizers file for which words between white space are independent. A
    document is its ids followed by ``end_id``. Every id lies in one piece:
    ``start`` counts the document's ids before it, ``sequence_id`` and
    ``offset`` say where it stands. ids_crc32 is over the ids as little-endian
    32-bit numbers. Rows that repeat a doc_id are packed each on its own;
    doc_row tells them apart.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rpartition("/")[2]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(SparkFiles.get(name))
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch):
                ids, bounds = ids_of.texts(part["text"])
                for key, start, stop in zip(part["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    packer.add((key, row), np.append(ids[start:stop], np.uint32(end_id)))
                    row += 1
                yield from packer.placed()
        packer.close()
        yield from packer.placed()
        del ids_of
        return_memory()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(pack, PIECES)


class Packer:
    """Places documents of one task; ``placed`` gives the finished pieces."""

    def __init__(self, window: int = WINDOW, first_sequence: int = 0):
        self.window = window
        self.next_sequence = first_sequence
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list]] = {}
        self.n_open = 0
        self.rows: list[tuple] = []

    def add(self, key: tuple, ids: np.ndarray) -> None:
        """Full windows of a long document stand alone; the rest is placed."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self._finish([(key, start, ids[start : start + self.window], len(ids))])
        if whole < len(ids):
            self._place((key, whole, ids[whole:], len(ids)))

    def _place(self, piece: tuple) -> None:
        size, n = len(piece[2]), self.counts
        # Change of the sum of squares, halved, when a window at level h rises
        # to h + size; a full window leaves the count, a new one had none.
        levels = self.window - size
        change = n[size:] - n[: levels + 1] + 1.0
        change[0] = n[size] + 0.5
        change[levels] = 0.5 - n[levels] if levels else 0.5
        change[1:][n[1 : levels + 1] == 0] = np.inf
        level = levels - int(np.argmin(change[::-1]))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            n[level] -= 1
            self.n_open -= 1
        pieces.append(piece)
        if level + size == self.window:
            self._finish(pieces)
        else:
            self._hold(pieces)
            if self.n_open > MOST_OPEN:
                self.pour(MOST_OPEN // 2)

    def _hold(self, pieces: list[tuple]) -> None:
        level = sum(len(p[2]) for p in pieces)
        self.open.setdefault(level, []).append(pieces)
        self.counts[level] += 1
        self.n_open += 1

    def close(self) -> None:
        """Finish all windows."""
        self.pour(0)

    def pour(self, keep: int) -> None:
        """Fill the fullest open windows with what the emptiest ones hold, until
        ``keep`` are left."""
        left = [pieces for level in sorted(self.open) for pieces in self.open[level]]
        self.open, self.counts[:], self.n_open = {}, 0, 0
        spare: list[tuple] = []
        while len(left) > keep or (spare and not keep):
            pieces = left.pop() if left else []
            room = self.window - sum(len(p[2]) for p in pieces)
            while room and (spare or left):
                if not spare:
                    spare = left.pop(0)
                key, start, ids, total = spare.pop()
                pieces.append((key, start, ids[:room], total))
                if len(ids) > room:
                    spare.append((key, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self._finish(pieces)
        for pieces in [*left, *([spare] if spare else [])]:
            self._hold(pieces)

    def _finish(self, pieces: list[tuple]) -> None:
        at = 0
        for (doc, row), start, ids, total in pieces:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.rows.append((doc, start, len(ids), crc, total, self.next_sequence, at, row))
            at += len(ids)
        self.next_sequence += 1

    def placed(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*self.rows)], names)
        self.rows = []


class WordIds:
    """Token ids of texts, looked up word by word.

    Texts repeat most of their words, so each distinct word is encoded once
    and remembered by its 64-bit hash, up to REMEMBERED_WORDS; punctuation behind
    a word counts as a word of its own. An instance serves one task, so that its
    memory ends with it.
    """

    def __init__(self, path: str):
        # A task has one core; threads of the tokenizer would only wait for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Words of plain letters skip normalizing and splitting, if the
        # tokenizer does no more to them than to lower their case.
        self.model = Tokenizer(self.tokenizer.model)
        self.letters_direct = all(
            self._full(w) == self.model.encode(w.lower()).ids
            for w in ("a", "The", "WORDS", "unbelievable", "qzxv", "McDonald")
        )
        self.symbols_apart = all(
            self._full(word + symbols) == self._full(word) + self._full(symbols)
            for word in ("a", "The", "qzxv", "x9")
            for symbols in (".", ",", '."', "'", "...", "###", ")-(")
        )
        self._forget()

    def _full(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's bounds."""
        words = split_words(texts)
        if self.symbols_apart:
            words = cut_symbols(words)
        if not len(words.starts):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            data = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
        place = self.place[np.searchsorted(self.known, distinct)]
        starts, lengths = self.bounds[place][which], (self.bounds[place + 1] - self.bounds[place])[which]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
        return ids, np.concatenate(([0], ends))[words.bounds]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        direct = [self.letters_direct and w.isascii() and w.isalpha() for w in words]
        quick = iter(self.model.encode_batch_fast([w.lower() for w, d in zip(words, direct) if d]))
        full = iter(
            self.tokenizer.encode_batch_fast([w for w, d in zip(words, direct) if not d], add_special_tokens=False)
        )
        coded = [next(quick if d else full).ids for d in direct]
        place = len(self.bounds) - 1 + np.arange(len(words))
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(coded), np.uint32, lengths.sum())))
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], np.concatenate((self.place, place))[order]


def cut_symbols(words: Words) -> Words:
    """The words with the ASCII symbols at their end as words of their own, where
    no other symbol stands before them and an ASCII letter or digit right before."""
    seen = np.cumsum(_SYMBOL[words.data], dtype=np.int32)
    at = np.flatnonzero(_SYMBOL[words.data[words.ends - 1]] & ~_SYMBOL[words.data[words.starts]])
    earlier = seen[words.starts[at]]
    cuts = words.ends[at] - (seen[words.ends[at] - 1] - earlier)
    apart = (seen[cuts - 1] == earlier) & _LETTER_OR_DIGIT[words.data[cuts - 1]]
    at, cuts = at[apart], cuts[apart]
    starts, ends = np.insert(words.starts, at + 1, cuts), np.insert(words.ends, at, cuts)
    return Words(words.data, words.offsets, starts, ends, words.bounds + np.searchsorted(at, words.bounds))
