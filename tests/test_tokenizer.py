"""The native CSV tokenizer against Python's csv module on generated text."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catchflow.sources.delimited import explode_records, split_header

CELL = st.text(alphabet=st.sampled_from(list('ab ø;,\t"\n\r1') + [" ", "é"]), max_size=8)


def write_csv(rows, sep):
    buf = io.StringIO(newline="")
    csv.writer(buf, delimiter=sep, quotechar='"', lineterminator="\n", quoting=csv.QUOTE_MINIMAL).writerows(rows)
    return buf.getvalue()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sep=st.sampled_from([";", ",", "\t"]),
    width=st.integers(1, 4),
    data=st.data(),
)
def test_tokenizer_matches_csv_module(spark, sep, width, data):
    # Made-up rows; the first is the header. Rows are never blank, so the
    # csv module and the tokenizer must agree record for record.
    rows = data.draw(st.lists(st.lists(CELL, min_size=width, max_size=width), min_size=1, max_size=6))
    rows = [r for r in rows if any(c.strip(" \t") for c in r) or len(r) > 1]
    if not rows:
        return
    text = write_csv(rows, sep)
    df = spark.createDataFrame([(1, text)], "id int, text string")
    files = split_header(df, F.col("text"), sep, ["id"])
    got = [list(r.fields) for r in explode_records(files, sep, ["id"], "id").orderBy("record_no").collect()]
    header = files.collect()[0].header
    want = list(csv.reader(io.StringIO(text, newline=""), delimiter=sep))
    assert [list(header)] + got == want
