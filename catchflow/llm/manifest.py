"""Merkle manifests: one root digest for a table, and a proof for each row.

Rows are leaves of a binary hash tree per group, and the groups' roots are the
leaves of one more tree. The trees are worked through by time-forward processing:
nodes have labels in an order that puts children before parents; a priority queue
in that order delivers each node's digest to its parent. A second sweep, in
reverse order, hands every node the rest of its proof, down to the leaves.

A queue never holds more than a block of 2 ** BLOCK_LEVELS leaves. What leaves a
block is sent to its parent's block by a shuffle, so a table takes one round a
BLOCK_LEVELS levels (three for 60 billion rows) and a large group is as well
spread as many small ones.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.llm.neighbours import numbered
from catchflow.llm.tables import written

BLOCK_LEVELS = 12
_PROOF = "array<struct<before: string, after: string>>"
_PROOF_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def record_digest(*columns: Column) -> Column:
    """Hex SHA-256 of a row: of each value's UTF-8 length, ``:`` and text, one
    after the other, with ``-`` for a null."""

    def framed(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def prove(leaves: DataFrame, group: str, order: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` (with a ``leaf`` digest) and for each row: ``subroot`` of its
    group's tree, the table's ``root`` and the ``proof`` that leads there.

    Groups stand in the order of ``group`` and their rows in that of ``order``,
    nulls first; rows that tie are ordered by their digest. Two neighbours each
    make a parent, the SHA-256 of their hex digests; a last node without a
    neighbour makes one alone. A single leaf is its own root. A step of a proof
    names what stands ``before`` and ``after`` the node in its parent; see
    ``folded``. Other columns of ``leaves`` are kept; names beginning with
    ``__node_`` are reserved.
    """
    order_by = [F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first(), F.col("__node_digest")]
    placed = numbered(leaves.withColumnRenamed("leaf", "__node_digest"), order_by, "__node_number")
    groups = placed.groupBy(F.col(group).alias("__node_group")).agg(F.min("__node_number").alias("__node_tree"), F.count("*").alias("__node_size"))
    nodes = placed.join(groups, placed[group].eqNullSafe(groups["__node_group"])).drop("__node_group")
    nodes = nodes.withColumn("__node_place", F.col("__node_number") - F.col("__node_tree")).drop("__node_number")
    rounds = _rounds(nodes, block_levels)

    # Trees are numbered in the order of their groups.
    tops = numbered(rounds[-1].select(F.col("__node_tree").alias("__node_group"), "__node_digest"), [F.col("__node_group")], "__node_place")
    count = tops.count()
    tops = tops.select("__node_group", "__node_digest", F.lit(0).cast("long").alias("__node_tree"), "__node_place", F.lit(count).cast("long").alias("__node_size"))
    upper = _rounds(tops, block_levels)
    root = upper[-1].select("__node_tree", "__node_place", F.lit("").alias("subroot"), F.col("__node_digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    found = _handed_down(upper, root, block_levels)
    found = found.select(F.col("__node_group").alias("__node_tree"), F.lit(0).cast("long").alias("__node_place"), F.col("__node_digest").alias("subroot"), "root", "proof")
    found = _handed_down(rounds, found, block_levels).withColumnRenamed("__node_digest", "leaf")
    return found.select(*leaves.columns, "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof, one after the other."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def _block(levels: int) -> Column:
    return F.shiftright("__node_place", levels).alias("__node_block")


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, of those blocks' blocks, and so on,
    until every tree has one node."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("__node_size")).first()[0] or 1) > 1:
        keep = [F.col(f"__node_{name}") for name in ("tree", "place", "size", "digest")]
        blocks = rounds[-1].select(*keep).groupBy("__node_tree", _block(levels))
        tops = blocks.applyInArrow(lambda block: _top(block, levels), "__node_tree long, __node_place long, __node_size long, __node_digest string")
        rounds.append(written(tops, "nodes"))
    return rounds


def _top(block: pa.Table, most: int) -> pa.Table:
    levels, nodes = _swept(block, most)
    tree, place, size = (block[f"__node_{name}"][0].as_py() for name in ("tree", "place", "size"))
    columns = [[tree], [place >> most], [-(-size >> most)], [nodes[levels, 0]]]
    return pa.table(dict(zip(("__node_tree", "__node_place", "__node_size", "__node_digest"), columns)))


def _swept(block: pa.Table, most: int) -> tuple[int, dict[tuple[int, int], str]]:
    """How far a block rises, ``most`` levels unless its tree ends below, and the
    digest of each of its nodes by level and place."""
    block = block.sort_by("__node_place")
    levels = min((block["__node_size"][0].as_py() - 1).bit_length(), most)
    nodes: dict[tuple[int, int], str] = {}
    # Messages to nodes: (label, sender's place, digest).
    queue = [((0, n), 0, digest) for n, digest in enumerate(block["__node_digest"].to_pylist())]
    while queue:
        label, _, digest = heappop(queue)
        if label[0]:
            while queue and queue[0][0] == label:
                digest += heappop(queue)[2]
            digest = hashlib.sha256(digest.encode()).hexdigest()
        nodes[label] = digest
        if label[0] < levels:
            heappush(queue, ((label[0] + 1, label[1] // 2), label[1], digest))
    return levels, nodes


def _handed_down(rounds: list[DataFrame], found: DataFrame, levels: int) -> DataFrame:
    """The first round's nodes with their proofs, from those of the last one's."""
    for nodes in rounds[-2::-1]:
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        found = nodes.groupBy("__node_tree", _block(levels)).cogroup(found.groupBy("__node_tree", "__node_place")).applyInArrow(
            lambda block, above: _proofs(block, above, levels), f"{fields}, subroot string, root string, proof {_PROOF}"
        )
    if len(rounds) == 1:
        found = rounds[0].join(found, ["__node_tree", "__node_place"])
    return found


def _proofs(block: pa.Table, above: pa.Table, most: int) -> pa.Table:
    """A block's nodes with their proofs: what they lack of their top's proof."""
    block = block.sort_by("__node_place")
    levels, nodes = _swept(block, most)
    top = above.to_pylist()[0]
    proofs = [None] * block.num_rows
    # Labels are negative, so that the queue runs from the top down.
    queue = [((-levels, 0), top["proof"])]
    while queue:
        (level, place), proof = heappop(queue)
        level, place = -level, -place
        if not level:
            proofs[place] = proof
            continue
        left, right = nodes[level - 1, 2 * place], nodes.get((level - 1, 2 * place + 1))
        heappush(queue, ((1 - level, -2 * place), [{"before": "", "after": right or ""}, *proof]))
        if right:
            heappush(queue, ((1 - level, -2 * place - 1), [{"before": left, "after": ""}, *proof]))
    for name in ("subroot", "root"):
        block = block.append_column(name, pa.array([top[name]] * block.num_rows, pa.string()))
    return block.append_column("proof", pa.array(proofs, _PROOF_ARROW))
