"""Near-duplicate texts: one-permutation minhash, banded buckets, star links.

Texts with equal shingle sets are folded into one class first, so a passage
copied a million times is one vertex. The classes' signatures fall into banded
buckets, and each bucket links its members only to its smallest one: links
grow with the members, not with their pairs. Every link is confirmed on the
full shingle sets.

A star can miss a link between two members that are both unlike its centre.
Buckets whose members are still in different components are therefore checked
once more. Texts that share most of a template, yet are not alike enough, can make
such a group very large. It is first split by rare shingles: two texts can only be
linked if they share one of their rarest shingles, so a template alone no longer
holds them together. What is left of a group is dealt into blocks, every two blocks
meet in one task, and shingle sets are compared there by counting common shingles.
Only confirmed links leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.llm.components import connected_components
from catchflow.llm.memory import return_memory
from catchflow.llm.minhash import HASH_BITS, band_keys, shingle_sets, signatures
from catchflow.llm.tables import written
from catchflow.llm.words import SMALL_SLICE, mix, slices

#: Texts are linked when 100 * intersection >= SIMILAR_PERCENT * union.
SIMILAR_PERCENT = 75
#: Texts of a block in the second check.
BLOCK_TEXTS = 512
#: Shingles compared at once there; with BLOCK_TEXTS it bounds a task's memory.
_COLUMNS = 8192
#: Counters that tell rare shingles from frequent ones: 2 to this power.
_COUNTER_BITS = 18

_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id and kept.

    Links join texts whose sets of five-word shingles are alike enough;
    component_id is the smallest doc_id reachable by them and kept marks the
    row that has it. Texts without words, and nulls, are linked with nothing.
    Rows that repeat a doc_id count as one document. Rows without a doc_id
    can't be linked: their component_id is null and they are kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = written(texts.mapInArrow(_profiles, _PROFILE), "profiles")
    classes = (
        profiles.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("class_id"))
    )
    heads = profiles.select("doc_id", "n_shingles", "bands").join(
        classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"
    )
    members = _bucket_members(heads)
    stars = members.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    bucketed = members.select("id").distinct()
    candidates = written(
        texts.join(bucketed, texts.doc_id == bucketed.id, "left_semi").dropDuplicates(["doc_id"]), "candidates"
    )
    linked = connected_components(_confirmed(candidates, stars))
    missed = _links_missed(candidates, members, linked)
    # Equal sets hang on their class; classes hang together by the links.
    copies = profiles.join(classes, ["set_a", "set_b"]).where("doc_id != class_id")
    copies = copies.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    groups = connected_components(linked.toDF("a", "b").union(missed))
    copied = copies.join(groups, copies.b == groups.id, "left").select("a", F.coalesce("component", "b").alias("component"))
    found = groups.union(copied).groupBy("id").agg(F.min("component").alias("component"))
    out = profiles.join(found, profiles.doc_id == found.id, "left")
    component = F.coalesce("component", "doc_id")
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=SMALL_SLICE):
            sets, bounds = shingle_sets(part["text"])
            sizes = np.diff(bounds)
            keys = band_keys(signatures(sets, bounds))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.reshape(-1))
            )
            columns = [part["doc_id"], pa.array(sizes), *(pa.array(_set_hash(sets, bounds, n)) for n in (1, 2)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
        return_memory()


def _set_hash(sets: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit sum over each set's scrambled shingles; two seeds tell sets apart."""
    with np.errstate(over="ignore"):
        total = np.concatenate(([np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(seed << 56)))))
        return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _bucket_members(heads: DataFrame) -> DataFrame:
    """(id, centre) for each text and bucket that it shares with others; the
    centre is the bucket's smallest id."""
    keyed = heads.select(F.col("doc_id").alias("id"), F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre != last")
    return keyed.join(shared.select("key", "centre"), "key").select("id", "centre").distinct().checkpoint()


def _confirmed(texts: DataFrame, links: DataFrame) -> DataFrame:
    """The links (a, b) whose full shingle sets are alike enough."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return links.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(_alike, "a long, b long")


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a", SMALL_SLICE):
            (left, lb), (right, rb) = shingle_sets(part["text_a"]), shingle_sets(part["text_b"])
            pair = [np.repeat(np.arange(len(b) - 1, dtype=np.uint64) << np.uint64(48), np.diff(b)) for b in (lb, rb)]
            both = np.intersect1d(left | pair[0], right | pair[1], assume_unique=True)
            common = np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=part.num_rows)
            keep = 100 * common >= SIMILAR_PERCENT * (np.diff(lb) + np.diff(rb) - common)
            yield part.select(["a", "b"]).filter(pa.array(keep))
        return_memory()


def _links_missed(texts: DataFrame, members: DataFrame, linked: DataFrame) -> DataFrame:
    """Confirmed links between texts that share buckets but not yet a component
    of ``linked``."""
    groups = connected_components(members.select(F.col("id").alias("a"), F.col("centre").alias("b")))
    placed = groups.withColumnRenamed("component", "grp").join(linked, "id", "left")
    placed = _unsettled(placed.select("id", "grp", F.coalesce("component", "id").alias("component"))).checkpoint()
    large = placed.where(F.col("size") > BLOCK_TEXTS)
    if not large.isEmpty():
        placed = placed.where(F.col("size") <= BLOCK_TEXTS).union(_unsettled(_split_by_rare_shingles(texts, large)))
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "id", "component", "grp", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )
    rows = dealt.join(texts.select("doc_id", "text"), dealt.id == texts.doc_id).drop("doc_id")
    return rows.groupBy("grp", "i", "j").applyInPandas(_block_links, "a long, b long")


def _unsettled(placed: DataFrame) -> DataFrame:
    """(id, grp, component, size) of the groups in which a link may be missing.
    Stars have tested all there is between two texts, or where one component is left."""
    sizes = placed.groupBy("grp").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(sizes.where("size > 2 and low != high"), "grp").select("id", "grp", "component", "size")


def _split_by_rare_shingles(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows of ``placed`` in smaller groups (id, grp, component), without
    those that no missing link can end in.

    With all shingles in one order, two texts that are alike enough share one
    among the first of both. The order only decides how well groups split: rare
    shingles come first, by counters of a fixed number.
    """
    rows = written(placed.join(texts.select("doc_id", "text"), placed.id == texts.doc_id).drop("doc_id", "size"), "large-groups")
    counted = rows.select("text").mapInArrow(_shingle_counts, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    counted = counted.toPandas()
    counts = np.zeros(1 << _COUNTER_BITS, np.int64)
    counts[counted["counter"]] = counted["n"]
    rare = rows.mapInArrow(lambda batches: _rare_shingles(batches, counts), "id long, component long, key long, leads boolean")
    rare = written(rare, "rare-shingles")
    shared = rare.groupBy("key").agg(
        F.min("id").alias("centre"), F.bool_or("leads").alias("leads"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    shared = shared.where("leads and low != high").select("key", "centre")
    together = connected_components(rare.join(shared, "key").select(F.col("id").alias("a"), F.col("centre").alias("b")))
    return together.withColumnRenamed("component", "grp").join(placed.select("id", "component"), "id").select("id", "grp", "component")


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(HASH_BITS - _COUNTER_BITS)).astype(np.int64)


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _COUNTER_BITS, np.int64)
    for batch in batches:
        for part in slices(batch, size=SMALL_SLICE):
            counts += np.bincount(_counters(shingle_sets(part["text"])[0]), minlength=len(counts))
        return_memory()
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["counter", "n"])


def _rare_shingles(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text, as many as it takes for a text alike
    enough to share one. ``leads`` marks those that suffice for the smaller set
    of the two."""
    for batch in batches:
        for part in slices(batch, size=SMALL_SLICE):
            sets, bounds = shingle_sets(part["text"])
            sizes = np.diff(bounds)
            owner, uses = np.repeat(np.arange(len(sizes)), sizes), counts[_counters(sets)]
            order = np.lexsort((sets, uses, owner))
            place = np.arange(len(sets)) - bounds[owner]
            # Common shingles needed: of the larger set, and of the smaller one.
            larger = -(-SIMILAR_PERCENT * sizes // 100)
            smaller = -(-2 * SIMILAR_PERCENT * sizes // (100 + SIMILAR_PERCENT))
            # A counter of 1 belongs to a shingle that no other text has.
            kept = (place <= (sizes - larger)[owner]) & (uses[order] > 1)
            owner, place, rare = owner[kept], place[kept], sets[order][kept]
            key = mix(rare ^ mix(part["grp"].to_numpy().view(np.uint64))[owner]).view(np.int64)
            columns = [part["id"].take(pa.array(owner)), part["component"].take(pa.array(owner)), pa.array(key)]
            leads = pa.array(place <= (sizes - smaller)[owner])
            yield pa.RecordBatch.from_arrays([*columns, leads], ["id", "component", "key", "leads"])
        return_memory()


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of one block, or of two, that lie in different
    components."""
    left = np.flatnonzero(rows["block"] == rows["i"])
    right = np.flatnonzero(rows["block"] == rows["j"])
    sets, bounds = shingle_sets(pa.array(rows["text"], pa.string()))
    owner, sizes = np.repeat(np.arange(len(rows)), np.diff(bounds)), np.diff(bounds)
    shingles, column, uses = np.unique(sets, return_inverse=True, return_counts=True)
    # Shingles of one text alone are common to no two texts.
    number = np.cumsum(uses > 1) - 1
    shared = uses[column] > 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        here = slice(*np.searchsorted(column, (start, start + _COLUMNS)))
        has = np.zeros((len(rows), _COLUMNS), np.float32)
        has[owner[here], column[here] - start] = 1
        common += has[left] @ has[right].T
    union = sizes[left][:, None] + sizes[right] - common
    component = rows["component"].to_numpy()
    x, y = np.nonzero((100 * common >= SIMILAR_PERCENT * union) & (component[left][:, None] != component[right]))
    ids = rows["id"].to_numpy()
    # One link for each two components is enough to join them.
    found = pd.DataFrame({"a": ids[left[x]], "b": ids[right[y]], "p": component[left[x]], "q": component[right[y]]})
    return found.drop_duplicates(["p", "q"])[["a", "b"]]
