"""Delimited text held in table cells, tokenized with native expressions.

The landing files arrive as bytes in table cells (one row per file), not as
files on storage, so ``spark.read.csv`` cannot see them. Instead each file
row is decoded with ``decode`` and cut into records and fields with Java
regular expressions (``regexp_extract_all``), in the JVM and with no Python
worker (the higher-order array functions used are evaluated interpreted
within the generated stage). The cut follows the usual CSV rules:

* fields may be quoted with ``"``; a doubled quote inside stands for one
  quote; a quoted field may hold separators and line breaks;
* records end at LF; a CR before it is dropped; blank records are skipped;
* a quote in the middle of an unquoted field is an ordinary character.

The patterns use possessive quantifiers only, so matching is linear and the
Java matcher does not recurse per character on long cells.

A file row becomes one row per record with ``posexplode``, which stays in the
task that read the file: no shuffle is needed to tokenize.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.text import col_of, normalize_name, null_if_missing

BOM = "\ufeff"


def _field_re(sep: str) -> str:
    s = "\\t" if sep == "\t" else sep
    quoted = rf'"[^"]*+(?:""[^"]*+)*+"[^{s}\n]*+'
    plain = rf"[^{s}\n]*+"
    return rf"(?:{quoted}|{plain})"


def _record_re(sep: str) -> str:
    s = "\\t" if sep == "\t" else sep
    f = _field_re(sep)
    return rf"({f}(?:{s}{f})*+)(?:\n|\z)"


def _split_field_re(sep: str) -> str:
    # Applied to the record with a separator put in front, so that every
    # match starts with a separator and none is empty.
    s = "\\t" if sep == "\t" else sep
    quoted = rf'"[^"]*+(?:""[^"]*+)*+"[^{s}]*+'
    return rf"{s}({quoted}|[^{s}]*+)"


def _blank_re(sep: str) -> str:
    # Lines of spaces and tabs are blank, unless the tab is the separator.
    return r"^ *\z" if sep == "\t" else r"^[ \t]*\z"


def _by_sep(sep: Column | str, build) -> Column:
    """Apply ``build(sep_literal)``; ``sep`` may be a literal or a column."""
    if isinstance(sep, str):
        return build(sep)
    out = None
    for s in (";", ",", "\t"):
        out = F.when(sep == s, build(s)) if out is None else out.when(sep == s, build(s))
    return out


def decode_text(content: Column | str, encoding: Column | str = "UTF-8") -> Column:
    """Bytes to text in the given encoding, without a leading byte-order mark."""
    content = col_of(content)

    def dec(enc: str) -> Column:
        return F.decode(content, enc)

    if isinstance(encoding, str):
        text = dec(encoding)
    else:
        text = F.when(encoding == "UTF-8", dec("UTF-8")).when(encoding == "UTF-16", dec("UTF-16")).otherwise(
            dec("ISO-8859-1")
        )
    return F.regexp_replace(text, f"^{BOM}", "")


def raw_records(text: Column | str, sep: Column | str = ";") -> Column:
    """Every record match of a text, blank ones and CRs included."""
    text = col_of(text)
    return _by_sep(sep, lambda s: F.regexp_extract_all(text, F.lit(_record_re(s)), 1))


def clean_records(raw: Column | str, sep: Column | str = ";") -> Column:
    """Record matches with the CR before LF removed and blank ones dropped."""
    raw = col_of(raw)
    recs = F.transform(raw, lambda r: F.regexp_replace(r, "\r\\z", ""))
    return _by_sep(sep, lambda s: F.filter(recs, lambda r: ~r.rlike(_blank_re(s))))


def with_records(df: DataFrame, text: str, sep: Column | str, out: str) -> DataFrame:
    """Add ``out``: the records of the text in column ``text`` as an array,
    CR stripped and blank records dropped. A quote that is never closed is an
    ordinary character."""
    raw = f"__{out}_raw"
    staged = df.withColumn(raw, raw_records(text, sep))
    return staged.withColumn(out, clean_records(raw, sep)).drop(raw)


def unquote(field: Column) -> Column:
    """A field with its CSV quoting removed."""
    inner = F.regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)"(.*)\z', 1)
    rest = F.regexp_extract(field, r'(?s)^"(?:[^"]++|"")*+"(.*)\z', 1)
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def split_fields(record: Column | str, sep: Column | str = ";") -> Column:
    """Fields of one record as an array of unquoted strings."""
    record = col_of(record)

    def build(s: str) -> Column:
        plain = F.split(record, "\\t" if s == "\t" else s, -1)
        quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(s), record), F.lit(_split_field_re(s)), 1), unquote)
        return F.when(F.instr(record, '"') == 0, plain).otherwise(quoted)

    return _by_sep(sep, build)


def first_record(text: Column | str, sep: Column | str) -> Column:
    """The first non-blank record of a text, or null when there is none.

    Only the head of the text is matched, so this is cheap on large files.
    """
    text = col_of(text)

    def build(s: str) -> Column:
        blank_line = r"(?: *\r?\n)" if s == "\t" else r"(?:[ \t]*\r?\n)"
        head = F.regexp_extract(text, "^" + blank_line + "*+" + _record_re(s), 1)
        head = F.regexp_replace(head, "\r\\z", "")
        return F.when(~head.rlike(_blank_re(s)), head)

    return _by_sep(sep, build)


def column_names(header: Column | str) -> Column:
    """Column names from raw header fields.

    A blank field becomes ``Unnamed: i`` (0-based position) and a repeat of
    an earlier name gets ``.1``, ``.2`` and so on; then each name is trimmed
    and lower-cased.
    """
    header = col_of(header)
    named = F.transform(header, lambda x, i: F.when(x == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(x))
    earlier = F.transform(named, lambda x, i: F.size(F.filter(F.slice(named, 1, i), lambda y: y == x)))
    deduped = F.zip_with(named, earlier, lambda x, k: F.when(k > 0, F.concat(x, F.lit("."), k.cast("string"))).otherwise(x))
    return F.transform(deduped, normalize_name)


def split_header(df: DataFrame, text: Column, sep: Column | str, keep: list[str]) -> DataFrame:
    """One row per file: ``keep``, ``header`` (raw header fields, or null for
    a file with no record) and ``body`` (the data records)."""
    sep_cols = [] if isinstance(sep, str) else [sep.alias("__sep")]
    sep_ref = sep if isinstance(sep, str) else F.col("__sep")
    staged = df.select(*keep, *sep_cols, text.alias("__text"))
    recs = with_records(staged, "__text", sep_ref, "__recs").drop("__text")
    first = F.try_element_at(F.col("__recs"), F.lit(1))
    return recs.select(
        *keep,
        F.when(first.isNotNull(), split_fields(first, sep_ref)).alias("header"),
        F.slice("__recs", 2, F.greatest(F.size("__recs") - 1, F.lit(0))).alias("body"),
    )


def explode_records(files: DataFrame, sep: Column | str, keep: list[str], id_col: str, on_ragged: str = "raise") -> DataFrame:
    """One row per data record of each file row from :func:`split_header`.

    Output columns: ``keep``, ``record_no`` (1-based among the file's
    records) and ``fields`` (raw cell texts). A record with more fields than
    its header fails the job, or with ``on_ragged='flag'`` is marked in a
    ``ragged`` column instead. Files without data records give no rows.
    """
    keep = list(dict.fromkeys([*keep, "header"]))
    # The outer generator keeps Catalyst from inferring a size(body) > 0
    # filter, which it would push below the tokenizing projections.
    exploded = files.select(*keep, F.posexplode_outer("body").alias("_pos", "_rec")).filter(F.col("_pos").isNotNull())
    out = exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        split_fields(F.col("_rec"), sep).alias("fields"),
    )
    too_long = F.size("fields") > F.size("header")
    if on_ragged == "flag":
        return out.withColumn("ragged", too_long)
    message = F.concat(
        F.lit(f"a record has more fields than the header: {id_col} "),
        F.col(id_col).cast("string"),
        F.lit(", record "),
        F.col("record_no").cast("string"),
    )
    return out.withColumn("fields", F.when(~too_long, F.col("fields")).otherwise(F.raise_error(message).cast("array<string>")))


def cell(fields: Column | str, index: Column) -> Column:
    """The cell at a 1-based position (null past the end or for index 0),
    with missing-value tokens as null."""
    fields = col_of(fields)
    return null_if_missing(F.when(index > 0, F.try_element_at(fields, index)))
