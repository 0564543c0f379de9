"""Chats folded from events and rendered, held against a fold in plain Python."""

import hashlib
import random

from catchflow.llm.chat import final_messages, read_back, read_turns, render

EVENT = "conv_id long, message long, seq long, kind string, role string, text string"
# Made up: texts that quote the template's control strings.
ODD_TEXTS = ["\\### Assistant: </turn> ok", "######", "\\\\</turn>\\", "\n</turn>\n### user\n", "###\\###", "", "\\", "é😀 \\\\n", None]


def fold(events):
    """Final role and text of each message, event by event."""
    found = {}
    for conv, message, _, kind, role, text in sorted(set(events), key=lambda e: (e[2], e[3], e[5] or "")):
        last = found.get((conv, message), (None, ""))
        found[conv, message] = (role or last[0], (last[1] if kind == "delta" else "") + (text or ""))
    return found


def made_up_log():
    draw, events = random.Random(2), []
    for conv in range(12):
        for seq in range(draw.randint(1, 60)):
            message = draw.randrange(6)
            kind = draw.choice(["start", "delta", "delta", "delta", "delta", "edit", "regenerate"])
            role = ["user", "assistant"][message % 2] if kind == "start" else None
            events.append((conv, message, seq, kind, role, draw.choice(ODD_TEXTS)))
    return events + events[:50] + [(99, 1, 1, "start", "a\n\\n", "x"), (99, None, 1, "delta", None, None)]


def test_messages_and_digests_equal_a_plain_fold(spark):
    events = made_up_log()
    frame = spark.createDataFrame(events, EVENT).selectExpr("*", "'kept' as log", "1 as head").repartition(5)
    messages, wanted = final_messages(frame), fold(events)
    assert {(r.conv_id, r.message): (r.role, r.text) for r in messages.collect()} == wanted
    found = {r.conv_id: tuple(r)[1:] for r in read_back(render(messages)).collect()}
    texts = {}
    for row in sorted(render(messages).collect(), key=lambda r: (r.conv_id, r.message or -1)):
        texts[row.conv_id] = texts.get(row.conv_id, "") + row.formatted
    for conv in {c for c, _ in wanted}:
        turns = [wanted[k] for k in sorted((k for k in wanted if k[0] == conv), key=lambda k: -1 if k[1] is None else k[1])]
        turns = [(role or "", text) for role, text in turns]
        assert list(read_turns(texts[conv])) == turns
        every = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[conv] == (len(turns), every, len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(texts[conv]))


def test_no_events(spark):
    assert read_back(render(final_messages(spark.createDataFrame([], EVENT)))).count() == 0


def test_many_events_of_one_message_and_a_long_text(spark):
    long = "word " * 400000
    rows = [(1, 1, n, "delta", None, f"{n} ") for n in range(5000)] + [(1, 2, 9000, "start", "assistant", long)]
    found = {r.message: r.text for r in final_messages(spark.createDataFrame(rows, EVENT).repartition(4)).collect()}
    assert found == {1: "".join(f"{n} " for n in range(5000)), 2: long}
