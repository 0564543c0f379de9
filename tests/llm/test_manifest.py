"""Manifests held against a hash tree in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from catchflow.llm.manifest import folded, proof_text, prove, record_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the siblings on its way, lowest first."""
    paths, runs = [[] for _ in leaves], [[n] for n in range(len(leaves))]
    while len(leaves) > 1:
        for n, run in enumerate(runs):
            for leaf in run:
                paths[leaf] += leaves[n ^ 1 : (n ^ 1) + 1]
        leaves = [sha(*leaves[n : n + 2]) for n in range(0, len(leaves), 2)]
        runs = [sum(runs[n : n + 2], []) for n in range(0, len(runs), 2)]
    return leaves[0], paths


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_equal_those_of_a_plain_tree(spark, odd_documents, levels):
    more = spark.range(100, 137).selectExpr("id as doc_id", "'text' as text", "if(id < 130, 'xx', 'é') as lang", "'s' as source")
    docs = odd_documents.select("doc_id", "text", "lang", "source").union(more).withColumn("number", F.lit("kept"))
    digest = record_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "text")))
    found = prove(docs.select("doc_id", "lang", "number", digest.alias("leaf")), "lang", "doc_id", levels)
    found = found.select("*", proof_text(F.col("proof")).alias("path"), folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    groups = {}
    for row in docs.collect():
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.text)))
        groups.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, leaf))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in order]
    root, upper = tree([subroot for subroot, _ in trees])
    wanted = []
    for lang, (subroot, paths), above in zip(order, trees, upper):
        for (known, doc, leaf), path in zip(sorted(groups[lang]), paths):
            wanted.append((doc if known else None, lang, "kept", leaf, subroot, root, "".join(path + above), root))
    rows = [(r.doc_id, r.lang, r.number, r.leaf, r.subroot, r.root, r.path, r.again) for r in found]
    assert sorted(rows, key=repr) == sorted(wanted, key=repr)


def test_tables_of_one_row_and_of_none(spark):
    rows = spark.createDataFrame([(1, "a", "0" * 64)], "doc_id long, lang string, leaf string")
    assert tuple(prove(rows, "lang", "doc_id").first())[2:] == ("0" * 64, "0" * 64, "0" * 64, [])
    assert prove(rows.where("false"), "lang", "doc_id").count() == 0
