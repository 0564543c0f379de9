import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from catchflow.llm import packing
from catchflow.llm.packing import Packer, pack_documents
from catchflow.llm.token_counts import count_tokens
from catchflow.llm.words import span_hashes

PARTS = [
    "'s", "'re", "'r", "'ll", "'l", "'", "''", "'d", "'v", " ", "  ", "\n", "\t", "\u00a0", "\u2028", "\x1c", "\x85", "The", "ing", "\u00e9", "e\u0301",
    "\u65e5\u672c", "23", "\u00b2", "----", "!!", "<|endoftext|>", "<|endo", "\U0001f600", "aaaaaaa", "=", "xyzzy", "Q", "McX,", "a.b", "\x7f,",
]


@pytest.fixture()
def texts():
    draw = random.Random(3)
    made = ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(1500)]
    return [*made, None, "", " " * 700, "-" * 300 + "x", "'" * 5 + "s", "z" * 5000]


def test_counts_equal_the_library(spark, texts, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for row in count_tokens(docs, path, limit=20).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), want[row.doc_id], want[row.doc_id] > 20), text


def test_counts_of_odd_rows(odd_documents, no_documents, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    assert count_tokens(odd_documents, path).where("n_tokens is null").count() == 0
    assert count_tokens(odd_documents, path).count() == odd_documents.count()
    assert count_tokens(no_documents, path).count() == 0


def test_packing_holds_every_id_once(spark, texts, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    rows, pieces, windows = pack_documents(docs, path).collect(), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    for number, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[number], key=lambda r: r.start):
            cut = np.array(ids[r.start : r.start + r.length], "<u4").tobytes()
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(cut), len(ids))
            at += r.length
        assert at == len(ids)
    for placed in windows.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(windows) <= sum(r.length for r in rows) / 2048 + 2  # one window open in each of two tasks


def test_packing_odd_rows(odd_documents, no_documents, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    packed = pack_documents(odd_documents, path)
    assert packed.select("doc_row").distinct().count() == odd_documents.count()
    assert packed.where("doc_id = 12").select("length", "doc_tokens").collect() == [(1, 1)]
    assert pack_documents(no_documents, path).count() == 0


def test_a_document_goes_where_the_squares_grow_least():
    packer = Packer(window=10)
    for size in (6, 3):
        packer.add((size, 0), np.ones(size, np.uint32))
    # Level 9 counts one window; another 6 may stand at its own level.
    assert packer.counts.tolist() == [0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0]
    packer.add((6, 1), np.ones(6, np.uint32))
    packer.add((4, 1), np.ones(4, np.uint32))
    assert packer.next_sequence == 1 and packer.counts.sum() == 1


def plain_level(counts, size, window):
    """The fill level, 0 for a new window, that makes the sum of squares smallest;
    of equal ones the fullest."""
    def squares(level):
        after = Counter(counts)
        after[level] -= bool(level)
        after[level + size] += level + size < window
        return sum(n * n for n in after.values())

    return min((h for h in range(window - size + 1) if h == 0 or counts[h]), key=lambda h: (squares(h), -h))


def test_documents_go_where_the_squares_stay_smallest():
    draw, packer, counts = random.Random(6), Packer(20), Counter()
    for n in range(400):
        size = draw.randint(1, 19)
        level = plain_level(counts, size, 20)
        counts[level] -= bool(level)
        counts[level + size] += level + size < 20
        packer.add((n, n), np.zeros(size, np.uint32))
        assert packer.counts.tolist() == [counts[h] for h in range(21)]


def test_open_windows_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "MOST_OPEN", 50)
    packer, most = Packer(2048), 0
    for n in range(3000):
        packer.add((n, n), np.full(1500, n, np.uint32))
        most = max(most, sum(map(len, packer.open.values())))
    packer.close()
    assert most <= 50 and packer.next_sequence == -(-3000 * 1500 // 2048)
    lengths = defaultdict(int)
    for doc, _, length, *_ in packer.rows:
        lengths[doc] += length
    assert set(lengths.values()) == {1500} and len(lengths) == 3000


def test_long_words_are_hashed_by_all_their_bytes():
    texts = [b"a" * 5000, b"a" * 5001, b"a" * 4999 + b"b", b"b" + b"a" * 4999, b"ab" * 2500, b"a" * 5000, b"x" * 9 + b"a" * 5000]
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    starts = ends - [len(t) for t in texts]
    starts[-1] += 9
    hashes = span_hashes(data, starts, ends)
    assert hashes[0] == hashes[5] == hashes[6] and len(set(hashes.tolist())) == 5
