"""Column expressions shared by the operators (all JVM-side built-ins)."""

from transitlens.functions.columns import (
    date_key,
    fold_text,
    lenient_decimal,
    lenient_int,
    lenient_long,
    round_half_away,
    round_half_even,
    service_time_secs,
    strip_space,
    yyyymmdd_date,
)

__all__ = [
    "date_key",
    "fold_text",
    "lenient_decimal",
    "lenient_int",
    "lenient_long",
    "round_half_away",
    "round_half_even",
    "service_time_secs",
    "strip_space",
    "yyyymmdd_date",
]
