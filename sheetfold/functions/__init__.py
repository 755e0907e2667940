"""Column -> Column expressions used by every mart. All run inside the JVM; none is a Python UDF."""

from sheetfold.functions.numbers import locale_number, nan_to_null, number_text, plain_decimal, round2, sum_exact
from sheetfold.functions.periods import cumulative_period, month_end, named_period, period_of, mm_yy_period
from sheetfold.functions.text import collapse_ws, normalize_label, strip_ordinal, unicode_trim

__all__ = [
    "collapse_ws", "cumulative_period", "locale_number",
    "mm_yy_period", "month_end", "named_period", "nan_to_null", "normalize_label", "number_text",
    "period_of", "plain_decimal", "round2", "strip_ordinal", "sum_exact", "unicode_trim",
]
