"""Column functions for untidy text cells.

Spark's ``trim`` removes ASCII spaces only; the exports are padded with tabs
and no-break spaces as well, so trimming here removes any Unicode white
space, the way Python's ``str.strip`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchflow.functions.vocabulary import FINAL_NOTE_CODE, MISSING_TOKENS

# Unicode white space plus the ASCII file/group/record/unit separators,
# which Python also treats as white space.
_WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; null stays null."""
    return F.regexp_replace(col_of(c), _STRIP_RE, "")


def normalize_name(c: Column | str) -> Column:
    """Header name as it is matched: trimmed, then lower-cased."""
    return F.lower(ustrip(c))


def is_final_note(code: Column | str) -> Column:
    """True when the trimmed document code is exactly the final-note code.

    Null and blank codes give false, so such rows are dropped one by one.
    """
    pattern = rf"(?U)^{_WS}*{FINAL_NOTE_CODE}{_WS}*\z"
    return F.coalesce(col_of(code).rlike(pattern), F.lit(False))


def null_if_missing(c: Column | str) -> Column:
    """Empty cells and the missing-value tokens of the CSV exports as null."""
    c = col_of(c)
    return F.when((c == "") | c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)
