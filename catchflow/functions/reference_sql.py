"""DuckDB formulations of the export rules, for cross-checking Spark jobs.

Each query that can be stated in plain SQL has a reference query (over
views named after the tables) built from these fragments. The tests run it
in DuckDB and compare with the Spark result. The fragments restate the
rules of :mod:`catchflow.functions` independently: DuckDB's RE2 regular
expressions, date casts and decimals rather than Spark's.
"""

from __future__ import annotations

# Unicode white space as Python's str.strip removes it.
WS = r"[\s\v\x{1c}-\x{1f}\x{85}\pZ]"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_RE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
DAY_FIRST_RE = r"^\d{1,2}\.\d{1,2}\.\d{4}$"
ZONE_RE = r"([+-])(\d{2}):(\d{2})$"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def is_final(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '^{WS}*0{WS}*$'), false)"


def utc_timestamp(x: str) -> str:
    """Naive UTC timestamp of landing-date text, or NULL."""
    s = strip(x)
    hh = f"(CASE WHEN length({s}) > 10 THEN CAST(substr({s}, 12, 2) AS INT) ELSE 0 END)"
    mi = f"(CASE WHEN length({s}) > 10 THEN CAST(substr({s}, 15, 2) AS INT) ELSE 0 END)"
    ss = f"(CASE WHEN substr({s}, 17, 1) = ':' THEN CAST(substr({s}, 18, 2) AS INT) ELSE 0 END)"
    us = f"CAST(rpad(substr(regexp_extract({s}, '\\.(\\d+)', 1), 1, 6), 6, '0') AS BIGINT)"
    sign = f"regexp_extract({s}, '{ZONE_RE}', 1)"
    oh = f"coalesce(try_cast(regexp_extract({s}, '{ZONE_RE}', 2) AS INT), 0)"
    om = f"coalesce(try_cast(regexp_extract({s}, '{ZONE_RE}', 3) AS INT), 0)"
    off = f"(CASE WHEN {sign} = '-' THEN -1 ELSE 1 END * ({oh} * 60 + {om}))"
    iso = (
        f"CASE WHEN {hh} <= 23 AND {mi} <= 59 AND {ss} <= 59 AND {oh} <= 23 AND {om} <= 59 THEN "
        f"CAST(try_cast(substr({s}, 1, 10) AS DATE) AS TIMESTAMP) "
        f"+ to_minutes({hh} * 60 + {mi} - {off}) + to_seconds({ss}) + to_microseconds({us}) END"
    )
    dmy = (
        f"CAST(try_cast(split_part({s}, '.', 3) || '-' || lpad(split_part({s}, '.', 2), 2, '0') || '-' "
        f"|| lpad(split_part({s}, '.', 1), 2, '0') AS DATE) AS TIMESTAMP)"
    )
    return f"(CASE WHEN regexp_matches({s}, '{ISO_RE}') THEN {iso} WHEN regexp_matches({s}, '{DAY_FIRST_RE}') THEN {dmy} END)"


def basic_clean(x: str) -> str:
    return f"replace(replace({x}, ' ', ''), ',', '.')"


def basic_valid(x: str) -> str:
    c = basic_clean(x)
    return (
        f"({x} IS NULL OR {x} = '' OR (regexp_matches({c}, '{NUMBER_RE}') "
        f"AND isfinite(try_cast({c} AS DOUBLE))))"
    )


def basic_value(x: str) -> str:
    c = basic_clean(x)
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN 0.0 WHEN {basic_valid(x)} THEN try_cast({c} AS DOUBLE) END)"


def basic_exact(x: str) -> str:
    c = basic_clean(x)
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN CAST(0 AS DECIMAL(28,6)) ELSE CAST({c} AS DECIMAL(28,6)) END)"


def lenient_value(x: str) -> str:
    s = strip(x)
    c = f"replace(replace(replace(replace(replace(replace({s}, chr(160), ''), ' ', ''), chr(9), ''), chr(13), ''), chr(10), ''), ',', '.')"
    zero = f"({x} IS NULL OR {s} IN ('', '-', '.'))"
    ok = f"(regexp_matches({c}, '{NUMBER_RE}') AND isfinite(try_cast({c} AS DOUBLE)))"
    return f"(CASE WHEN {zero} THEN 0.0 WHEN {ok} THEN try_cast({c} AS DOUBLE) END)", f"({zero} OR {ok})"


def monthly_from(source: str, keys: str = "") -> str:
    """Monthly totals SQL over a relation with landing_date, doc_type,
    round_weight and first_hand_value columns."""
    k = f"{keys}, " if keys else ""
    return f"""
SELECT {k}CAST(year(t) AS BIGINT) AS "year", CAST(month(t) AS BIGINT) AS "month",
       CAST(sum({basic_exact('round_weight')}) AS DOUBLE) AS rundvekt_tonn,
       CAST(sum({basic_exact('first_hand_value')}) AS DOUBLE) AS forstehandsverdi_nok,
       CAST(count(*) AS BIGINT) AS "rows"
FROM (
  SELECT {k}{utc_timestamp('landing_date')} AS t, round_weight, first_hand_value
  FROM {source}
  WHERE {is_final('doc_type')}
) WHERE t IS NOT NULL
GROUP BY ALL
"""
