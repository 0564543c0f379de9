"""Encoding and separator detection for report files, one pass per file.

Candidates are tried in a fixed order, encodings outermost: UTF-8 (with an
optional byte-order mark), UTF-16 (only with a byte-order mark) and
ISO-8859-1, which decodes any bytes; separators ``;``, ``,`` and tab within
each. A pair is accepted when the whole file decodes and its header line,
split on the separator with quotes respected, is not one field holding a
separator character. Separators are ASCII, so the header split does not
depend on which of the encodings decoded it; the first decodable encoding
is therefore the chosen one, and the first accepted separator under it.

Everything is a native expression over the ``content`` column: the UTF-8
check is ``is_valid_utf8``, the header is matched at the head of the
decoded text only, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.text import col_of
from catchflow.functions.vocabulary import REPORT_SEPARATORS
from catchflow.sources.delimited import decode_text, first_record, split_fields


def _utf16(unit: str) -> str:
    """Whole text of 16-bit units in hex; ``unit`` places the high byte."""
    plain, high, low = (unit.format(h) for h in ("(?:[^D].|D[0-7])", "D[89AB]", "D[C-F]"))
    return rf"\A(?:{plain}|{high}{low})*+\z"


def detect_encoding(content: Column | str) -> Column:
    content = col_of(content)
    bom16 = F.hex(F.substring(content, 1, 2)).isin("FFFE", "FEFF")
    # Surrogates must come in pairs; the first byte tells which half of a unit
    # comes first.
    units = F.when(F.hex(F.substring(content, 1, 1)) == "FF", F.hex(content).rlike(_utf16("..{}"))).otherwise(
        F.hex(content).rlike(_utf16("{}..")))
    return (
        F.when(F.is_valid_utf8(content), F.lit("UTF-8"))
        .when(bom16 & units, F.lit("UTF-16"))
        .otherwise(F.lit("ISO-8859-1"))
    )


def _accepted(fields: Column) -> Column:
    one = F.size(fields) == 1
    return ~(one & F.try_element_at(fields, F.lit(1)).rlike("[;,\t]"))


def with_dialect(df: DataFrame, content: str = "content") -> DataFrame:
    """Add ``encoding``, ``sep``, ``header`` (raw fields, byte-order mark
    removed) and ``text`` (the decoded file) to each file row.

    ``sep`` and ``header`` are null when the file has no header line or no
    separator is accepted; callers decide whether that fails.
    """
    staged = df.withColumn("encoding", detect_encoding(content))
    staged = staged.withColumn("text", decode_text(content, F.col("encoding")))
    heads = {f"__head{i}": first_record(F.col("text"), s) for i, s in enumerate(REPORT_SEPARATORS)}
    staged = staged.withColumns(heads)
    fields = {f"__fields{i}": split_fields(F.col(f"__head{i}"), s) for i, s in enumerate(REPORT_SEPARATORS)}
    staged = staged.withColumns(fields).drop(*heads)
    sep = header = None
    for i, s in enumerate(REPORT_SEPARATORS):
        f = F.col(f"__fields{i}")
        ok = f.isNotNull() & _accepted(f)
        sep = F.when(ok, F.lit(s)) if sep is None else sep.when(ok, F.lit(s))
        header = F.when(ok, f) if header is None else header.when(ok, f)
    return staged.withColumns({"sep": sep, "header": header}).drop(*fields)


def require_dialect(df: DataFrame, id_col: str) -> DataFrame:
    """Fail the job for a file that is empty or has no accepted separator."""
    message = F.concat(F.lit(f"no header line or separator found in {id_col} "), F.col(id_col).cast("string"))
    return df.withColumn("sep", F.when(F.col("sep").isNotNull(), F.col("sep")).otherwise(F.raise_error(message).cast("string")))
