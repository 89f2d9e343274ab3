"""Column expressions shared by the operators: keys, parsing and text rules."""

from strata.functions.keys import hash_key, recency, row_key
from strata.functions.text import (
    canonical_state,
    json_kind,
    normalize_code,
    parse_iso_instant,
    parse_whole_number,
    strip_ws,
    utc_date,
    week_start,
    words,
)

__all__ = [
    "canonical_state",
    "hash_key",
    "json_kind",
    "normalize_code",
    "parse_iso_instant",
    "parse_whole_number",
    "recency",
    "row_key",
    "strip_ws",
    "utc_date",
    "week_start",
    "words",
]
