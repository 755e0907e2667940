"""Number reading and rounding.

Sums are taken over decimals so that results do not depend on partitioning; rounding is
half-even on the shortest decimal form of a double (``bround``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
SUM_TYPE = "decimal(38,15)"


def plain_decimal(c: Column, outer_space: bool = False) -> Column:
    """The number a text holds when it is a plain decimal (sign, digits, optional fraction), else null."""
    s = F.regexp_replace(c, r"(?U)^\s+|\s+$", "") if outer_space else c
    return F.when(s.rlike(PLAIN_DECIMAL), s.cast("double"))


def locale_number(text: Column) -> Column:
    """Read report text the agri way: drop ASCII spaces, comma to point; blank or ``nan`` is 0."""
    s = F.replace(F.translate(text, " ", ""), F.lit(","), F.lit("."))
    return F.when((s == "") | (s == "nan"), F.lit(0.0)).otherwise(plain_decimal(s))


def round2(c: Column) -> Column:
    """Half-even rounding to 2 decimals."""
    return F.bround(c, 2)


def sum_exact(c: Column) -> Column:
    """Sum of doubles carried out in decimal arithmetic, returned as a double."""
    return F.sum(c.cast(SUM_TYPE)).cast("double")


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL."""
    return F.when(~F.isnan(c), c)


def number_text(num: Column) -> Column:
    """A number as text, the shortest form with at least one fractional digit (``7.0``, ``100.5``)."""
    whole = (num == F.floor(num)) & (F.abs(num) < F.lit(1e16))
    plain = F.regexp_replace(num.cast("string").try_cast("decimal(38,18)").cast("string"), "0+$", "")
    return (
        F.when(whole, F.concat(num.cast("decimal(20,0)").cast("string"), F.lit(".0")))
        .when(num.cast("string").contains("E") & (F.abs(num) > 1e-15), F.coalesce(plain, num.cast("string")))
        .otherwise(num.cast("string"))
    )
