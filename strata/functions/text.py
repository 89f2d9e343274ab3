"""Parsing and normalising loose text from Bronze."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with seconds, an optional fraction and a zone of Z or +HH:MM.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# White space as Python's str.split() sees it: Unicode White_Space plus the
# four ASCII information separators.
WHITE_SPACE = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"

MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def normalize_code(c: Column | str) -> Column:
    """Trimmed, lower-cased text; inner white space is kept."""
    return F.lower(strip_ws(c))


def canonical_state(c: Column | str) -> Column:
    """``open`` or ``closed`` whatever the case and padding, else NULL."""
    s = normalize_code(c)
    return F.when(s.isin("open", "closed"), s)


def parse_iso_instant(c: Column | str) -> Column:
    """ISO-8601 text with a Z or numeric offset as a UTC instant, else NULL.

    Digits of the fraction beyond microseconds are cut off."""
    c = _c(c)
    micros = F.regexp_replace(c, r"(\.\d{6})\d+", "$1")
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(micros, F.lit(ISO_INSTANT_FORMAT)))


def parse_whole_number(c: Column | str, signed: bool = True) -> Column:
    """Trimmed text of digits (with an optional sign) as bigint, else NULL."""
    t = strip_ws(c)
    pattern = r"^[+-]?[0-9]+$" if signed else r"^[0-9]+$"
    return F.when(t.rlike(pattern), t.try_cast("bigint"))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(_c(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_start(c: Column | str) -> Column:
    """The Monday on or before an instant's UTC date."""
    days = F.floor(F.unix_micros(_c(c)) / F.lit(MICROS_PER_DAY)).cast("int")
    # Day 0 (1970-01-01) was a Thursday, three days after a Monday.
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def words(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, as an array (NULL for a
    NULL text).  Leading or trailing white space only adds empty pieces,
    which are dropped."""
    return F.array_remove(F.split(_c(c), f"{WHITE_SPACE}+"), "")


def json_kind(type_name: Column) -> Column:
    """JSON type of a variant from its ``schema_of_variant`` name."""
    return (
        F.when(type_name == "VOID", F.lit("null"))
        .when(type_name == "STRING", F.lit("string"))
        .when(type_name == "BOOLEAN", F.lit("boolean"))
        .when(type_name.startswith("ARRAY"), F.lit("array"))
        .when(type_name.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )
