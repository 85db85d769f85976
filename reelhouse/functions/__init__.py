"""Column expressions shared by every layer."""

from reelhouse.functions.columns import (
    as_date,
    clean_id,
    clean_lower,
    clean_text,
    clean_upper,
    date_lit,
    is_blank,
    local_date,
    parse_whole_seconds,
    ratio,
    standardize,
    surrogate_key,
    ts_lit,
    utc_date,
)

__all__ = [
    "as_date",
    "clean_id",
    "clean_lower",
    "clean_text",
    "clean_upper",
    "date_lit",
    "is_blank",
    "local_date",
    "parse_whole_seconds",
    "ratio",
    "standardize",
    "surrogate_key",
    "ts_lit",
    "utc_date",
]
