"""Seekable frames and texts rearranged for infilling, held against plain strings."""

import hashlib
import random

from catchflow.llm import infilling
from catchflow.llm.frames import FramedText


def test_frames_cut_and_find_as_strings_do():
    draw = random.Random(3)
    text = "".join(draw.choices("abé漢😀<P>", k=400))
    for size in (1, 7, 64, 4096):
        framed = FramedText.of(text.encode(), size)
        assert len(framed) == len(text)
        for _ in range(60):
            start, stop = sorted(draw.choices(range(len(text) + 1), k=2))
            cut = framed.cut(start, stop)
            assert b"".join(cut.chunks()).decode() == text[start:stop] and len(cut) == stop - start
            assert framed.find("<P>", start) == text.find("<P>", start)
    assert FramedText.of(b"").sha256() == hashlib.sha256().hexdigest()


def plain_infill(doc, text):
    """The same rule on whole strings."""
    draws = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    one, two, keep, order = (int(draws[n : n + 8], 16) for n in (0, 8, 16, 24))
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or keep % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_digests_equal_those_of_whole_strings(spark, odd_documents, no_documents):
    rows = [(n, f"x<{'PSM'[n % 3]}" * (n % 4) + "é😀\n" * n) for n in range(100, 160)] + [(1, "a <M> b"), (2, "<"), (3, "<P")]
    docs = odd_documents.select("doc_id", "text", "id").unionByName(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' as id"))
    found = infilling.infilled_digests(infilling.infill(docs)).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = []
    for row in docs.collect():
        text = row.text or ""
        form, prefix, middle, out = plain_infill(row.doc_id, text)
        wanted.append((row.doc_id, len(text), form, prefix, middle, sha(out), sha(text)))
    assert {r[2] for r in wanted} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)
    assert infilling.infilled_digests(infilling.infill(no_documents)).count() == 0


def test_long_texts_pass_in_many_frames():
    text = "word é " * 3000
    framed = FramedText.of(text.encode(), 256)
    for form in ("psm", "spm"):
        out = infilling._arranged(framed, form, 5000, 9000)
        assert len(set(out.frames) & set(framed.frames)) > 0
        assert b"".join(infilling.restored(out, form).chunks()).decode() == text
