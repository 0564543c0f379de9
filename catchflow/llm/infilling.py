"""Texts rearranged for fill-in-the-middle training, on seekable frames.

A text is cut in two places and its middle is moved behind the rest, so that a
model learns to write what lies between a beginning and an end. The text is
held as compressed frames (see ``frames``): only frames with a cut in them are
opened, and digests are taken frame by frame, so a very long text costs memory
for its UTF-8 bytes, its compressed frames and one open frame.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.llm.frames import FramedText
from catchflow.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = re.compile("|".join((PREFIX, SUFFIX, MIDDLE)).encode())
_MARKS = {mark: FramedText.of(mark.encode()) for mark in (PREFIX, SUFFIX, MIDDLE)}
#: Of 100 texts, so many stay plain; of 100 others, so many begin with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

_HEAD = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
INFILLED = f"{_HEAD}, frames array<binary>, ends array<long>"
DIGESTS = f"{_HEAD}, output_sha256 string, restored_sha256 string"


def infill(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, the text's number n of
    code points, its form, prefix_chars, middle_chars, and the rearranged text as
    Zstandard ``frames`` with the code points up to each one's end in ``ends``.

    ``seed`` and doc_id alone decide on form and cuts, so reruns and repeated
    rows agree; rows without a doc_id are treated alike. Forms: ``psm`` is prefix,
    suffix, middle; ``spm`` suffix, prefix, middle, each after its mark;
    ``plain`` is the text as it was, with null prefix_chars and middle_chars.
    Texts that contain a mark, are empty or null stay plain.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].cast(pa.large_binary())):
                    raw = memoryview(text.as_buffer() or b"")
                    framed = FramedText.of(raw)
                    form, first, second = _plan(seed, doc, len(framed), _MARK.search(raw) is not None)
                    out = _arranged(framed, form, first, second)
                    pieces = (None, None) if form == "plain" else (first, second - first)
                    rows.append((doc, len(framed), form, *pieces, out.frames, out.ends))
                yield _batch(rows, [*_HEAD_TYPES, pa.list_(pa.binary()), pa.list_(pa.int64())], INFILLED)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(rearrange, INFILLED)


def infilled_digests(infilled: DataFrame) -> DataFrame:
    """The rows of ``infill`` with hex SHA-256 digests in place of their texts:
    of the rearranged text, and of the original one rebuilt from it."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in zip(*(batch[name].to_pylist() for name in batch.schema.names)):
                framed = FramedText(*row[-2:])
                rows.append((*row[:-2], framed.sha256(), restored(framed, row[2]).sha256()))
            yield _batch(rows, [*_HEAD_TYPES, pa.string(), pa.string()], DIGESTS)

    return infilled.mapInArrow(digests, DIGESTS)


_HEAD_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]


def _batch(rows: list[tuple], types: list[pa.DataType], schema: str) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in schema.split(", ")])


def _plan(seed: int, doc: int | None, size: int, marked: bool) -> tuple[str, int, int]:
    """A text's form and its two cuts, drawn by a hash of seed and doc_id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).hexdigest()
    one, two, keep, order = (int(digest[n : n + 8], 16) for n in range(0, 32, 8))
    cuts = sorted((one % (size + 1), two % (size + 1)))
    if not size or marked or keep % 100 >= 100 - PLAIN_PERCENT:
        return "plain", *cuts
    return "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm", *cuts


def _arranged(text: FramedText, form: str, first: int, second: int) -> FramedText:
    if form == "plain":
        return text
    prefix = _MARKS[PREFIX] + text.cut(0, first)
    suffix = _MARKS[SUFFIX] + text.cut(second, len(text))
    outer = prefix + suffix if form == "psm" else suffix + prefix
    return outer + _MARKS[MIDDLE] + text.cut(first, second)


def restored(text: FramedText, form: str) -> FramedText:
    """The original text of a rearranged one, found by its marks."""
    if form == "plain":
        return text
    inner = text.find(SUFFIX if form == "psm" else PREFIX, len(PREFIX))
    middle = text.find(MIDDLE, inner)
    outer = text.cut(len(PREFIX), inner), text.cut(inner + len(PREFIX), middle)
    prefix, suffix = outer if form == "psm" else outer[::-1]
    return prefix + text.cut(middle + len(MIDDLE), len(text)) + suffix
