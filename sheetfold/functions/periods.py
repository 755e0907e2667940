"""Period labels of report headers, read under the four rules the reports use.

* ``named``  ``за <месяц> <yyyy>``: nominative month name, four-digit year.
* ``prefix`` label starting with ``MM.YY`` (not followed by a digit).
* ``clean``  all but digits and dots dropped, then ``M.YY``.
* ``strict`` the label itself must be ``M.YY``.

Every rule gives the month's last day, or null when the label does not fit or the month is not 1-12.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetfold.layouts import MONTHS

NAMED = r"(?U)за\s(\w+)\s(\d{4})"
PREFIX = r"^([0-9]{2})\.([0-9]{2})(?![0-9])"
CUMULATIVE = r"(?Uiu)^за\s(?:январь\s?-\s?(\w+)\s)?(\d{4})\z"
MONTH_DOT_YEAR = r"^([0-9]+)\.([0-9]{2})\z"
MODES = ("named", "prefix", "clean", "strict")


def month_end(year: Column, month: Column) -> Column:
    """Last day of the month; null for a month outside 1-12 or a year before 1."""
    ok = month.between(1, 12) & (year >= 1)
    first = F.try_to_date(
        F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"), F.lit("1")), "yyyy-M-d"
    )
    return F.when(ok, F.last_day(first))


def _month_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(m), F.lit(i + 1)) for i, m in enumerate(MONTHS)))


def named_period(label: Column) -> Column:
    """Month end of the first ``за <word> <yyyy>`` in the label, when the word is a month name."""
    matched = label.rlike(NAMED)
    word = F.lower(F.regexp_extract(label, NAMED, 1))
    year = F.regexp_extract(label, NAMED, 2).try_cast("int")
    month = F.try_element_at(_month_map(), word)
    return F.when(matched, month_end(year, month))


def cumulative_period(label: Column) -> Column:
    """End of the last month covered by ``за январь-<месяц> <yyyy>``, or by ``за <yyyy>``, which is December."""
    word = F.lower(F.regexp_extract(label, CUMULATIVE, 1))
    month = F.when(word == "", F.lit(12)).otherwise(F.try_element_at(_month_map(), word))
    return F.when(label.rlike(CUMULATIVE), month_end(F.regexp_extract(label, CUMULATIVE, 2).try_cast("int"), month))


def mm_yy_period(label: Column, mode: str) -> Column:
    """Month end of a ``MM.YY`` label under the ``prefix``, ``clean`` or ``strict`` rule (year 2000+YY)."""
    if mode == "prefix":
        pattern, s = PREFIX, label
    elif mode == "clean":
        pattern, s = MONTH_DOT_YEAR, F.regexp_replace(label, r"[^0-9.]", "")
    elif mode == "strict":
        pattern, s = MONTH_DOT_YEAR, label
    else:
        raise ValueError(f"unknown period rule {mode!r}")
    matched = s.rlike(pattern)
    month = F.regexp_extract(s, pattern, 1).try_cast("int")
    year = F.regexp_extract(s, pattern, 2).try_cast("int") + 2000
    return F.when(matched, month_end(year, month))


def period_of(label: Column, mode: str) -> Column:
    """Dispatch on the rule name."""
    return named_period(label) if mode == "named" else mm_yy_period(label, mode)
