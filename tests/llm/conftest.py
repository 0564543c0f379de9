import random

import pytest

SYLLABLES = "ba ke lo mi nu pa re so ti vu".split()


@pytest.fixture()
def prose():
    """Invented text of ``n`` words; the same for the same seed."""

    def make(n: int, seed: int) -> str:
        draw = random.Random(seed)
        words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n)]
        return "".join(w + draw.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for w in words)

    return make


@pytest.fixture()
def odd_documents(spark, prose):
    """Documents with nulls, empty and long texts, ties and repeated rows, and
    extra columns named like those the operators make inside."""
    rows = [(n, prose(60 + n, n), "en", f"s{n % 3}") for n in range(12)]
    rows += [
        (12, None, "en", "s0"), (13, "", None, None), (14, " \n\t ", "en", "s1"), (15, "ett", "no", None), (16, "12 !!", "en", "s2"),
        (17, prose(30000, 99), "en", "s1"), (18, rows[3][1], "en", "s2"), (18, rows[3][1], "en", "s2"),
        (19, rows[3][1].replace("ba", "BA"), None, None), (None, rows[4][1], "en", "s0"), (None, None, None, None),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for name in ("id", "component", "mix", "words", "count", "number", "found"):
        frame = frame.selectExpr("*", f"'kept' as {name}")
    return frame.repartition(3)


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def tokenizers():
    import os

    return os.environ["TOKENIZER_DIR"]
