"""Normalisation of identifiers that parties type by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (space, tab, CR, LF, form feed, vertical tab).
_EDGE_SPACE = r"^\s+|\s+$"


def clean_party(col: Column | str) -> Column:
    """Party id as parties mean it: trimmed of surrounding white space and
    upper-cased; a null or blank value becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.upper(F.regexp_replace(c, _EDGE_SPACE, ""))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def utc_date(time: str) -> Column:
    """The UTC date of a timestamp column, whatever the session's time zone."""
    day = 86_400_000_000
    return F.expr(f"date_add(date'1970-01-01', cast((unix_micros({time}) - pmod(unix_micros({time}), {day})) div {day} as int))")
