import random
import re

import pytest

from catchflow.llm import near_duplicates as module
from catchflow.llm.components import connected_components
from catchflow.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(texts):
    """Components by comparing every pair."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return sets, root


@pytest.mark.parametrize("block_texts", [512, 8])
def test_groups_equal_those_of_all_pairs(spark, prose, monkeypatch, block_texts):
    monkeypatch.setattr(module, "BLOCK_TEXTS", block_texts)
    draw, texts = random.Random(5), {}
    for n in range(40):
        texts[len(texts)] = base = prose(draw.choice([3, 6, 40, 120]), n)
        for _ in range(draw.choice([0, 0, 1, 12])):
            words = base.split(" ")
            for _ in range(draw.randint(0, 5)):
                words[draw.randrange(len(words))] = "changed"
            texts[len(texts)] = " ".join(words)
    sets, root = smallest_reachable(texts)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in texts
    }


def test_a_shared_template_does_not_hold_a_group_together(spark, prose, monkeypatch):
    """Texts that are four fifths template are not alike enough. Only two of them,
    which differ in a word, are left to compare; stars may have missed their link."""
    monkeypatch.setattr(module, "BLOCK_TEXTS", 8)
    template = prose(160, 1)
    texts = {n: f"{template} {' '.join(f'own{n}x{k}' for k in range(40))}" for n in range(300)}
    texts[300] = texts[299].replace("own299x39", "other")
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    placed = rows.select("doc_id", "doc_id", "doc_id").toDF("id", "grp", "component").selectExpr("id", "0L grp", "component", "301L size")
    left = module._split_by_rare_shingles(rows, placed).collect()
    assert {(r.id, r.grp, r.component) for r in left} == {(299, 299, 299), (300, 299, 300)}
    found = near_duplicates(rows).where("not kept").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(300, 299)]


def test_odd_rows(odd_documents, no_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert by_id[18].component_id == by_id[19].component_id == 3 and not by_id[18].kept
    assert all(by_id[n].n_shingles == 0 and by_id[n].kept for n in (12, 13, 14))
    assert by_id[15].n_shingles == 1
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2
    assert near_duplicates(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(tuple(r) for r in connected_components(links).collect())
    assert found == {n: 0 for n in range(61)} | {100: 100, 101: 100}
