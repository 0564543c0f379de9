"""Quality rules: fixed limits first, then boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.llm.boosting import BoostedTrees, fit_trees
from catchflow.llm.memory import return_memory
from catchflow.llm.text_statistics import COUNTS, FEATURES, text_statistics
from catchflow.llm.words import SMALL_SLICE, slices

#: Labelled documents that the trees are fitted on, about so many at most.
LABELLED_DOCUMENTS = 20000
#: Documents less likely to be good than this are rejected.
LEAST_CHANCE = 0.5
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50


def fit_quality(docs: DataFrame, labels: DataFrame, bound: int = LABELLED_DOCUMENTS) -> BoostedTrees:
    """Trees that tell documents of quality 1 from those of quality 0.

    ``labels`` has doc_id and quality. About ``bound`` labels are drawn by a
    hash of the id when there are more; only those documents' statistics reach
    the driver. Nulls are passed over.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = bound / max(bound, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    columns = ", ".join(f"{name} double" for name in ["quality", *FEATURES])
    rows = texts.select("quality", "text").mapInArrow(_features, columns).toPandas().sort_values(["quality", *FEATURES])
    return fit_trees(rows[list(FEATURES)].to_numpy(), rows["quality"].to_numpy() > 0, list(FEATURES.values()))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            _, features = text_statistics(part["text"])
            columns = [part["quality"].cast(pa.float64()), *map(pa.array, features.T)]
            yield pa.RecordBatch.from_arrays(columns, ["quality", *FEATURES])


def quality_of(docs: DataFrame, trees: BoostedTrees, text: Column) -> Column:
    """A struct with the COUNTS of each text, ``base_failed``, ``chance`` (of
    being good, by the trees) and ``kept``. Null texts have no words."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    fields = ", ".join(f"{name}: long" for name in COUNTS)

    @F.arrow_udf(f"struct<{fields}, base_failed: boolean, chance: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [text_statistics(p["text"]) for p in slices(pa.RecordBatch.from_arrays([texts], ["text"]), size=SMALL_SLICE)]
        parts = parts or [(np.empty((0, len(COUNTS)), np.int64), np.empty((0, len(FEATURES))))]
        counts, features = (np.concatenate(x) for x in zip(*parts))
        words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
        failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
        chance = shared.value.probability(features)
        return_memory()
        columns = [*counts.T.astype(np.int64), failed, chance, ~failed & (chance >= LEAST_CHANCE)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*COUNTS, "base_failed", "chance", "kept"])

    return judge(text)
