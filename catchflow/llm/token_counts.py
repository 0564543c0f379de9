"""Token counts of whole texts, from the compiled tokenizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.llm.transducers import END, TokenCounter, piece_starts
from catchflow.llm.words import slices, span_hashes, utf8

#: Distinct pieces whose counts a worker remembers.
REMEMBERED_PIECES = 1 << 21


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes of the UTF-8
    text, n_tokens and over_limit (more than ``limit`` tokens).

    Counts equal those of the tokenizers library for the file ``tokenizer``,
    without tokens added at the ends. Null and empty texts have none. A special
    token's text inside a document counts as that token.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rstrip("/").rpartition("/")[2]

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = PieceCounts.of(SparkFiles.get(name))
        parts = [counter.texts(part["text"]) for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select(F.col("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


class PieceCounts:
    """Counts texts piece by piece and remembers each distinct piece's count."""

    _loaded: dict[str, PieceCounts] = {}

    def __init__(self, counter: TokenCounter):
        self.counter = counter
        self.known, self.count = np.empty(0, np.uint64), np.empty(0, np.int64)

    @classmethod
    def of(cls, path: str) -> PieceCounts:
        if path not in cls._loaded:
            cls._loaded[path] = cls(TokenCounter.of(path))
        return cls._loaded[path]

    def texts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8(texts)
        size = len(data) - 8
        # One stream of characters, a closing mark after each text.
        lead = np.flatnonzero((data[:size] & 0xC0) != 0x80)
        points = np.frombuffer(data[:size].tobytes().decode().encode("utf-32-le"), "<u4")
        kinds = self.counter.classes[points]
        specials = np.zeros(len(texts), np.int64)
        for text in self._with_specials(texts, data[:size]):
            raw = data[offsets[text] : offsets[text + 1]].tobytes().decode()
            first = np.searchsorted(lead, offsets[text])
            for found in self.counter.special.finditer(raw):
                kinds[first + found.start() : first + found.end()] = END
                specials[text] += 1
        text_ends = np.searchsorted(lead, offsets[1:])
        begins = piece_starts(np.insert(kinds, text_ends, END))
        begins = np.delete(begins, text_ends + np.arange(len(texts)))
        # Marked characters (special tokens) begin pieces that hold no text.
        at = np.flatnonzero(begins)
        starts = lead[at]
        ends = np.append(starts[1:], size)
        real = kinds[at] != END
        starts, ends = starts[real], ends[real]
        counts = self._counts(data, starts, ends)
        total = np.concatenate(([0], np.cumsum(counts)))
        bounds = np.searchsorted(starts, offsets)
        return total[bounds[1:]] - total[bounds[:-1]] + specials

    def _with_specials(self, texts: pa.Array, data: np.ndarray) -> list[int]:
        if not self.counter.special.search(data.tobytes().decode()):
            return []
        return [n for n, text in enumerate(texts.to_pylist()) if text and self.counter.special.search(text)]

    def _counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.empty(0, np.int64)
        distinct, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > REMEMBERED_PIECES:
            self.known, self.count = np.empty(0, np.uint64), np.empty(0, np.int64)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            counts = self.counter.count_pieces(data, starts[first[new]], ends[first[new]])
            known = np.concatenate((self.known, distinct[new]))
            order = np.argsort(known, kind="stable")
            self.known, self.count = known[order], np.concatenate((self.count, counts))[order]
        return self.count[np.searchsorted(self.known, distinct)][which]
