"""Label cleaning. Java regexes need ``(?U)`` so that ``\\s`` also covers no-break spaces and tabs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unicode_trim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Trim, then replace every run of Unicode white space with one space."""
    return F.regexp_replace(unicode_trim(c), r"(?U)\s+", " ")


def strip_ordinal(c: Column) -> Column:
    """Drop a leading ordinal such as ``2. `` (digits, a dot, optional spaces)."""
    return F.regexp_replace(c, r"(?U)^\d+\.\s*", "")


def normalize_label(c: Column) -> Column:
    """The match key of a row label: collapsed white space, no ordinal, lower case."""
    return F.lower(strip_ordinal(collapse_ws(c)))
