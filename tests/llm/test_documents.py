"""Fingerprints, languages, quality and source mixing."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from catchflow.llm import jobs, language
from catchflow.llm.boosting import fit_trees
from catchflow.llm.fingerprints import fingerprint, lexicon, likeness
from catchflow.llm.language import LanguageModel, grams, language_of, learn_languages
from catchflow.llm.mixing import mix_sources
from catchflow.llm.neighbours import with_next
from catchflow.llm.quality import fit_quality, quality_of
from catchflow.llm.text_statistics import text_statistics
from catchflow.llm.words import utf8


def test_every_row_meets_the_next_one(spark):
    rows = spark.createDataFrame([(n * 3 % 101, f"t{n * 3 % 101}") for n in range(101)], "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.next_text for r in with_next(rows, "doc_id", ["text"]).collect()}
    assert found == {n: f"t{(n + 1) % 101}" for n in range(101)}
    assert with_next(rows.where("doc_id = 5"), "doc_id", ["text"]).first().next_text == "t5"


def test_fingerprints(odd_documents, no_documents):
    docs = odd_documents
    chosen = lexicon(docs, 0.1, 0.5)
    assert chosen and lexicon(no_documents) == []
    printed = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint(F.col("text"), chosen).alias("f")).collect()}
    assert printed[3] == printed[18] == printed[19] != printed[4]
    assert printed[12] == printed[13] == printed[14]
    a, b, c = (F.lit(printed[n]) for n in (3, 18, 4))
    same, other = docs.select(likeness(a, b), likeness(a, c)).first()
    assert same == 1.0 and 0 <= other < 0.5


def test_edited_copies_stay_likelier_than_neighbours(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = [r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()]
    found = jobs.document_fingerprints(spark, folder).orderBy("doc_id").collect()
    for text, after, row in zip(texts, texts[1:] + texts[:1], found, strict=True):
        cut = len(text) // 4
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert np.mean([r.near_edited > r.near_next for r in found]) > 0.9


def test_code_lengths_of_frozen_counts():
    """Contexts of at most three bytes, escapes by the number of kinds seen."""
    codes, counts = np.unique(grams(*utf8(pa.array(["abab", "ab"]))), return_counts=True)
    import pandas as pd

    model = LanguageModel.from_counts(pd.DataFrame({"lang": "x", "gram": codes.astype(np.int64), "n": counts}))
    # At the start "a" followed twice, one kind: 2 of 3; after "a" came "b" in
    # both texts' beginnings: 2 of 3; "c" escapes from all contexts.
    start, b_after_a = -np.log2(2 / 3), -np.log2(2 / 3)
    assert model.text_bits(pa.array(["ab"]))[0, 0] == pytest.approx(start + b_after_a)
    assert model.text_bits(pa.array(["", None])).tolist() == [[0.0], [0.0]]
    escape = np.log2(3 / 1) * 3 + np.log2((6 + 2) / 2)
    assert model.text_bits(pa.array(["c"]))[0, 0] == pytest.approx(escape + 8)


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    # Made up: one text among thousands has the only words with a "q".
    rows = [("zug um zug", "de")] * 5000 + [("qqqq", "de")]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, text string, lang string")
    for n in (0, 17):
        model = learn_languages(docs.withColumn("doc_id", (F.col("doc_id") + n) % 5001))
        assert int.from_bytes(b"qqqq") in model.codes[3]
    # With few grams kept, rare ones still count by their last two bytes.
    monkeypatch.setattr(language, "MOST_GRAMS", 8)
    model = learn_languages(docs)
    assert int.from_bytes(b"qqqq") not in model.codes[3] and int.from_bytes(b"qq") in model.codes[1]
    assert np.isfinite(model.text_bits(pa.array(["zug", "qqqq", "x"]))).all()


def test_held_out_languages(spark, data_root):
    found = jobs.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[0] > 0.97 and right[1] > 200


def test_languages_of_odd_rows(odd_documents, no_documents):
    model = learn_languages(odd_documents)
    assert model.languages == ["en", "no"]
    found = {r.doc_id: r.f for r in odd_documents.select("doc_id", language_of(odd_documents, model, F.col("text")).alias("f")).collect()}
    assert [found[n].lang for n in (12, 13, 14, 16, 3)] == ["und"] * 4 + ["en"]
    assert all(0 <= f.score <= 1 for f in found.values())
    nothing = learn_languages(no_documents)
    assert odd_documents.select(language_of(odd_documents, nothing, F.col("text"))["lang"]).distinct().collect() == [("und",)]


def test_statistics_equal_plain_counting(prose):
    texts = [prose(200, 1) * 2, "a b c\na b c\n\n\nd", " \n \n", "", None, "x|y <b> #1\nx|y <b> #1 ", "é é é é", "a b\x0ba b a"]
    counts, _ = text_statistics(pa.array(texts))
    for text, row in zip(texts, counts.tolist()):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n")
        triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [line for line in lines if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def test_trees_learn_and_keep_their_directions():
    draw = np.random.default_rng(1)
    rows = draw.random((3000, 3))
    labels = (rows[:, 0] + (rows[:, 1] > 0.5) * 0.6 + 0.1 * draw.normal(size=3000)) > 0.8
    trees = fit_trees(rows[:2000], labels[:2000], [1, 0, -1])
    assert np.mean((trees.probability(rows[2000:]) > 0.5) == labels[2000:]) > 0.9
    steps = np.linspace(-1, 2, 200)
    for feature, direction in ((0, 1), (2, -1)):
        for base in rows[:20]:
            line = np.tile(base, (200, 1))
            line[:, feature] = steps
            assert (direction * np.diff(trees.probability(line)) >= -1e-12).all()
    assert fit_trees(rows, np.ones(3000, bool), [0, 0, 0]).probability(rows).min() > 0.99


def test_quality_rules(spark, data_root, odd_documents, no_documents):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    trees = fit_quality(docs.where("doc_id % 2 = 0"), labels)
    judged = docs.where("doc_id % 2 = 1").select("doc_id", quality_of(docs, trees, F.col("text")).alias("f"))
    held_out = judged.join(labels, "doc_id").where("not f.base_failed")
    assert held_out.agg(F.avg((F.col("f.kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    found = odd_documents.select("doc_id", quality_of(docs, trees, F.col("text")).alias("f"))
    assert found.where("doc_id between 12 and 16 and not f.base_failed").count() == 0
    assert fit_quality(no_documents, labels).probability(np.zeros((1, 10)))[0] == pytest.approx(0.5)


def test_mix_comes_near_its_targets(spark, prose):
    rows = [(n, f"s{n % 4}", prose(20 + n * 7 % 90, n)) for n in range(600)] + [(n, "tiny", "a b") for n in range(600, 603)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mix_sources(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r.mix.size == len(r.text.split()) and 0 <= r.mix.copies <= 3
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        targets[r.source] = r.mix.target
    # "tiny" is held at three times its six words; the others share the rest 1 : 2 : 3 : 1.
    assert targets["tiny"] == 18 and taken["tiny"] == 18
    rest = sum(sizes.values()) - 18
    for source, weight in (("s0", 1), ("s1", 2), ("s2", 3), ("s3", 1)):
        assert targets[source] == pytest.approx(rest * weight / 7)
        assert taken[source] == pytest.approx(targets[source], rel=0.03)
    again = mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.mix for r in again} == {r.doc_id: r.mix for r in found}


def test_mix_of_odd_rows(odd_documents, no_documents):
    mixed = mix_sources(odd_documents, into="taken")
    assert mixed.count() == odd_documents.count() and mixed.columns == [*odd_documents.columns, "taken"]
    assert mix_sources(no_documents).count() == 0
