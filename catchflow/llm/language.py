"""Language identification by prediction with partial matching (PPM).

Each language has a tree of byte contexts up to ORDER bytes long with the
counts of the bytes that followed them. A byte's code length is that of the
longest known context; a byte that never followed it costs an escape (method C)
and is looked up after the next shorter context, at last among all 256 bytes.
The counts stay frozen while scoring, so a text's code length is an exact sum
over its bytes, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.llm.memory import return_memory
from catchflow.llm.words import slices, utf8

ORDER = 3
#: A language with more different grams than this, as noise among its texts makes them,
#: has those rarer than one in so many bytes counted by their last SHORT_GRAM bytes.
MOST_GRAMS = 1 << 19
SHORT_GRAM = 2
UNDETERMINED = "und"
#: A text is foreign if a byte of it costs more than so many times what is usual
#: for labelled texts of the language that suits it best.
MOST_TIMES_USUAL = 1.5
#: A byte's cost is that of the median piece of so many bytes, each in its own best
#: language, so that no number, key or passage in another language makes a text foreign.
PIECE = 64

#: Texts scored at once: each byte takes about 40 bytes of memory meanwhile.
SCORED_BYTES = 1 << 19

#: Different grams that a task counts before it hands them on.
COUNTED_GRAMS = 1 << 20

_HASH_BITS = 20
_FACTOR = np.uint32(0x9E3779B1)


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it in its text, as one number;
    before a text stand zeros."""
    size = len(data) - 8
    out = data[:size].astype(np.uint32)
    for back in range(1, ORDER + 1):
        out[back:] |= data[: max(0, size - back)].astype(np.uint32) << np.uint32(8 * back)
    for place in range(ORDER):
        early = offsets[:-1][np.diff(offsets) > place] + place
        out[early] &= np.uint32((1 << (8 * (place + 1))) - 1)
    return out


@dataclass
class LanguageModel:
    """``codes[k]`` holds the known grams of k + 1 bytes, ``bits[k]`` their code
    length in each language; ``contexts[k]`` and ``escapes[k]`` the contexts of
    k bytes and the cost of leaving them."""

    languages: list[str]
    codes: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> LanguageModel:
        """``counts``: lang, gram and n; also ``known``, the number of a gram's
        last bytes that were kept, if some are shorter. Contexts longer than
        that count the short grams as escapes, each its share of them."""
        languages = sorted(counts["lang"].unique())
        model = cls(languages, [], [], [], [])
        column = pd.Categorical(counts["lang"], languages).codes.astype(np.int64)
        gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
        known = np.broadcast_to(counts.get("known", ORDER + 1), len(counts))
        size = np.bincount(column, n, len(languages))
        for order in range(ORDER + 1):
            whole = known > order
            ends = gram[whole] & ((1 << (8 * (order + 1))) - 1)
            codes = np.unique(np.append(ends, 0))  # never empty
            seen = np.zeros((len(codes), len(languages)))
            np.add.at(seen, (np.searchsorted(codes, ends), column[whole]), n[whole])
            contexts, of = np.unique(codes >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                left = kinds + total * (size / seen.sum(0) - 1)
                escapes = np.where(total > 0, np.log2((total + left) / left), 0)
                own = np.log2((total + left)[of] / seen)
            shorter = model.lengths(order - 1, codes & ((1 << (8 * order)) - 1))
            model.codes.append(codes.astype(np.uint32))
            model.bits.append(np.where(seen > 0, own, escapes[of] + shorter))
            model.contexts.append(contexts.astype(np.uint32))
            model.escapes.append(escapes)
        return model

    def lengths(self, order: int, codes: np.ndarray) -> np.ndarray:
        """Code lengths of any grams of order + 1 bytes, one column a language."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8.0)
        codes = codes.astype(np.uint32)
        at = np.minimum(np.searchsorted(self.codes[order], codes), len(self.codes[order]) - 1)
        out = self.bits[order][at]
        new = np.flatnonzero(self.codes[order][at] != codes)
        if len(new):
            context = codes[new] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            known = (self.contexts[order][at] == context)[:, None]
            shorter = self.lengths(order - 1, codes[new] & np.uint32((1 << (8 * order)) - 1))
            out[new] = np.where(known, self.escapes[order][at], 0) + shorter
        return out

    def text_bits(self, texts: pa.Array) -> np.ndarray:
        """The code length of every whole text in every language."""
        return np.add.reduceat(*self.piece_bits(texts))

    def piece_bits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The code length of every PIECE of the texts in every language, and
        the number of each text's first piece. An empty text has one."""
        if not hasattr(self, "_slots"):
            self._slots = np.zeros(1 << _HASH_BITS, np.int32)
            self._slots[self._slot(self.codes[ORDER])] = np.arange(len(self.codes[ORDER]))
        data, offsets = utf8(texts)
        codes = grams(data, offsets)
        at = self._slots[self._slot(codes)]
        # Grams whose slot holds another one are few and are looked up fully.
        odd = np.flatnonzero(self.codes[ORDER][at] != codes)
        kinds, which = np.unique(codes[odd], return_inverse=True)
        other = self.lengths(ORDER, kinds)
        pieces = np.maximum(-(-np.diff(offsets) // PIECE), 1)
        first = np.cumsum(pieces) - pieces
        starts = np.repeat(offsets[:-1] - PIECE * first, pieces) + PIECE * np.arange(pieces.sum())
        ends = np.minimum(starts + PIECE, np.repeat(offsets[1:], pieces))
        out = np.empty((len(starts), len(self.languages)))
        for column in range(len(self.languages)):
            bits = self.bits[ORDER][:, column][at]
            bits[odd] = other[:, column][which]
            total = np.concatenate(([0.0], np.cumsum(bits)))
            out[:, column] = total[ends] - total[starts]
        return out, first

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * _FACTOR) >> np.uint32(32 - _HASH_BITS)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model of the languages in ``labelled`` (text, lang).

    Every byte of every text is counted, in Spark; the driver gathers one number
    for each gram of a language. What it gathers is bounded by MOST_GRAMS, however
    noisy the texts are. Rows without text or language are passed over.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    counts = labelled.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts.persist()  # used twice
    sizes = counts.groupBy("lang").agg(F.sum("n").alias("size"), F.count("*").alias("kinds"))
    rare = (F.col("kinds") > MOST_GRAMS) & (F.col("n") * MOST_GRAMS < F.col("size"))
    # The model has a column per language anyway, so their table is small.
    known = counts.join(F.broadcast(sizes), "lang").select(
        "lang", "n", F.when(rare, SHORT_GRAM).otherwise(ORDER + 1).alias("known"),
        F.when(rare, F.col("gram").bitwiseAND((1 << (8 * SHORT_GRAM)) - 1)).otherwise(F.col("gram")).alias("gram"),
    )
    model = LanguageModel.from_counts(known.groupBy("lang", "known", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts.unpersist()
    return model


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for part in (part for batch in batches for part in slices(batch)):
        languages = part["lang"].dictionary_encode()
        for n, language in enumerate(languages.dictionary.to_pylist()):
            texts = part["text"].filter(pa.array(languages.indices.to_numpy(zero_copy_only=False) == n))
            codes, counts = np.unique(grams(*utf8(texts)), return_counts=True)
            if language in held:
                before, so_far = held[language]
                codes, at = np.unique(np.concatenate([before, codes]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([so_far, counts])).astype(np.int64)
            held[language] = codes, counts
        if sum(len(codes) for codes, _ in held.values()) > COUNTED_GRAMS:
            yield from _count_rows(held)
            held = {}
    yield from _count_rows(held)
    return_memory()


def _count_rows(held: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for language, (codes, counts) in held.items():
        columns = [pa.array([language] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


def language_of(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` and ``bits`` for each text.

    The score is the winner's probability if all languages are equally likely,
    and ``bits`` the code length of a byte in the text's median PIECE. Texts that are null or have no letter are UNDETERMINED with score 0, as is
    every text if nothing was learned.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, bits: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names = np.array(shared.value.languages, object)
        parts = [_judge(shared.value, p["text"]) for p in slices(pa.RecordBatch.from_arrays([texts], ["text"]), size=SCORED_BYTES)]
        return_memory()
        best, score, least = np.concatenate(parts, 1) if parts else np.empty((3, 0))
        return pa.StructArray.from_arrays([pa.array(names[best.astype(int)], pa.string()), pa.array(score), pa.array(least)], ["lang", "score", "bits"])

    found = predict(text)
    written = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(
        F.when(written, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
        F.when(written, found["score"]).otherwise(0.0).alias("score"),
        F.when(written, found["bits"]).otherwise(0.0).alias("bits"),
    )


def _judge(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Three rows: the number of each text's language, its score and its bits a byte."""
    pieces, first = model.piece_bits(texts)
    bits = np.add.reduceat(pieces, first)
    score = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
    size = pc.fill_null(pc.binary_length(texts.cast(pa.large_string())), 0).to_numpy(zero_copy_only=False)
    count = np.diff(first, append=len(pieces))
    text = np.repeat(np.arange(len(first)), count)
    a_byte = pieces.min(1) / np.clip(size[text] - PIECE * (np.arange(len(pieces)) - first[text]), 1, PIECE)
    return np.stack([bits.argmin(1), score, a_byte[np.lexsort((a_byte, text))][first + (count - 1) // 2]])


def known_language_of(docs: DataFrame) -> Column:
    """As ``language_of``, for the very documents (text, lang) that are learned
    from. Texts foreign to all languages are UNDETERMINED; what a byte usually
    costs is the median over all texts labelled with the language found.

    A model finds every text it has learned from likely, gibberish too. So each
    half of the texts is judged by what the other half taught; equal texts are in
    the same half. A text labelled with a language that its half's model has not
    learned keeps that language: nothing speaks against it.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    models = [learn_languages(docs.where(half != n)) for n in (0, 1)]
    first, second = (language_of(docs, model, F.when(half == n, F.col("text"))) for n, model in enumerate(models))
    found = F.when(half == 0, first).otherwise(second)
    judged = docs.where("text is not null and lang is not null").select("lang", found.alias("found"))
    # Costs are counted by thousandths of a bit: few rows, however many texts there are.
    costs = judged.where("lang = found.lang").groupBy("lang", F.round("found.bits", 3).alias("bits")).count()
    usual = costs.groupBy("lang").agg(F.percentile("bits", F.lit(0.5), F.col("count"))).collect()
    foreign = F.lit(True)
    for lang, bits in usual:
        foreign = F.when(found["lang"] == lang, found["bits"] > MOST_TIMES_USUAL * bits).otherwise(foreign)
    learned = F.when(half == 0, F.col("lang").isin(models[0].languages)).otherwise(F.col("lang").isin(models[1].languages))
    alone = F.col("text").rlike(r"\p{L}") & ~learned
    return F.struct(
        F.when(alone, F.col("lang")).when(foreign, UNDETERMINED).otherwise(found["lang"]).alias("lang"),
        F.when(alone, 1.0).otherwise(found["score"]).alias("score"), found["bits"].alias("bits"),
    )
