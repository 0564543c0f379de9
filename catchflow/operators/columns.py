"""Header normalization and binding of column roles by alias.

A file's header decides which of its columns plays each role (date,
document type, weight, value). Binding happens once per file row, on the
header array, before records are exploded; each record then picks its cells
by position. Files with different headers are therefore read correctly in
one pass, without grouping them by header or reading them apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchflow.functions.text import col_of, normalize_name
from catchflow.functions.vocabulary import REQUIRED_TRANSACTION_ROLES, TRANSACTION_ROLES


def normalized(header: Column | str) -> Column:
    """Header fields trimmed and lower-cased; blanks and repeats kept."""
    return F.transform(col_of(header), normalize_name)


def alias_position(names: Column | str, aliases: Sequence[str]) -> Column:
    """1-based position of the first alias present among ``names``, in
    alias order (not column order); 0 when none is present."""
    names = col_of(names)
    hits = [F.nullif(F.array_position(names, F.lit(a)), F.lit(0)) for a in aliases]
    return F.coalesce(*hits, F.lit(0)).cast("int")


def bind_roles(names: Column | str, roles=TRANSACTION_ROLES) -> Column:
    """Struct with the 1-based position of each role's column (0 if none)."""
    return F.struct(*[alias_position(names, aliases).alias(role) for role, aliases in roles])


def bound_name(names: Column | str, position: Column) -> Column:
    return F.when(position > 0, F.try_element_at(col_of(names), position))


def missing_roles(positions: Column, required: Sequence[str] = REQUIRED_TRANSACTION_ROLES) -> Column:
    """Array of the required roles without a column, in role order."""
    flags = [F.when(positions[r] == 0, F.lit(r)) for r in required]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def require_roles(df: DataFrame, positions: str, id_col: str, required: Sequence[str] = REQUIRED_TRANSACTION_ROLES) -> DataFrame:
    """Fail the job for a file that lacks a required role's column."""
    missing = missing_roles(F.col(positions), required)
    message = F.concat(
        F.lit(f"no column for role(s) "), F.array_join(missing, ", "), F.lit(f" in {id_col} "), F.col(id_col).cast("string")
    )
    return df.withColumn(
        positions, F.when(F.size(missing) == 0, F.col(positions)).otherwise(F.raise_error(message).cast(df.schema[positions].dataType))
    )


def header_fields(df: DataFrame, source: str, id_col: str, header: str = "header") -> DataFrame:
    """One row per header field: source, file_id, position (0-based),
    raw_name and name (trimmed, lower-cased)."""
    return df.select(
        F.lit(source).alias("source"),
        F.col(id_col).cast("bigint").alias("file_id"),
        F.posexplode_outer(header).alias("position", "raw_name"),
    ).filter(F.col("position").isNotNull()).select("source", "file_id", F.col("position").cast("int"), "raw_name", normalize_name("raw_name").alias("name"))


def role_bindings(df: DataFrame, source: str, id_col: str, header: str = "header") -> DataFrame:
    """One row per file and role: the bound column name or null."""
    names = normalized(header)
    roles = F.array(*[
        F.struct(F.lit(role).alias("role"), bound_name(names, alias_position(names, aliases)).alias("column"))
        for role, aliases in TRANSACTION_ROLES
    ])
    return df.select(F.lit(source).alias("source"), F.col(id_col).cast("bigint").alias("file_id"), F.inline_outer(roles))
