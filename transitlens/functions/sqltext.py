"""SQL text fragments mirroring :mod:`transitlens.functions.columns`.

Used to write the reference SQL that states, in plain SQL over the landed
tables, what several operators return; the test suite runs it on DuckDB and
compares it with the Spark result.
"""

from __future__ import annotations

_WS = r"'^\s+|\s+$'"


def strip_space(x: str) -> str:
    return f"regexp_replace({x}, {_WS}, '', 'g')"


def lenient_int(x: str, type_name: str = "INTEGER") -> str:
    t = strip_space(x)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {type_name}) END)"


def lenient_long(x: str) -> str:
    return lenient_int(x, "BIGINT")


def lenient_decimal(x: str) -> str:
    t = strip_space(x)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def service_time_secs(x: str) -> str:
    parts = [lenient_long(f"string_split({x}, ':')[{i}]") for i in (1, 2, 3)]
    return f"({parts[0]} * 3600 + {parts[1]} * 60 + {parts[2]})"


def yyyymmdd_date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[0-9]{{8}}$') THEN TRY_CAST(TRY_STRPTIME({x}, '%Y%m%d') AS DATE) END)"


def round_half_away(x: str, places: int = 0) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,9)), {places}) AS DOUBLE)"


def date_key(x: str) -> str:
    return f"strftime({x}, '%Y-%m-%d')"


def with_ctes(ctes: list[tuple[str, str]], final: str) -> str:
    """Join named SELECTs into one ``WITH`` query ending in ``final``."""
    body = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in ctes)
    return f"WITH {body}\n{final.strip()}"
