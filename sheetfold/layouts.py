"""Report layouts: the fixed texts and positions each mart relies on.

Everything a new report kind would need lives here as data, so adding a report means adding
a layout, not an operator.
"""

from __future__ import annotations

from dataclasses import dataclass

# Site root that report hrefs are resolved against.
SITE_ROOT = "https://lending-stats.example"

# Phrases of link titles that select each report kind (matched case-sensitively).
AGRI_TITLE = "Кредиты банковского сектора субъектам предпринимательства"
INDUSTRY_TITLE = "Кредиты банковского сектора субъектам предпринимательства по видам экономической деятельности"
TOTAL_TITLE = "Кредиты банковского сектора экономике"
# Title phrases that exclude a link from the agri mart.
AGRI_TITLE_EXCLUDES = ("по видам экономической деятельности", "по расширенной классификации")

# Sheet names: the issued sheet by exact name, or by lower-cased fragment; the rates sheet by fragment.
ISSUED_SHEET = "Выдано"
ISSUED_FRAGMENT = "выдано"
RATES_FRAGMENT = "ставк"

# Body keyword of the agri data row (matched in any case).
AGRI_ROW_KEYWORD = "сельское"
# Row keyword of the all-loans rate row in the rates sheet.
ALL_LOANS_RATE_KEYWORD = "по всем кредитам"

# Content types of fetched documents (matched as lower-cased substrings).
XLSX_CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet"
HTML_CONTENT_TYPE = "text/html"
SPREADSHEET_FRAGMENT = "spreadsheetml.sheet"

# Nominative Russian month names, January to December.
MONTHS = (
    "январь", "февраль", "март", "апрель", "май", "июнь",
    "июль", "август", "сентябрь", "октябрь", "ноябрь", "декабрь",
)

# Suffix and excluded prefix of industry amount column names.
AMOUNT_SUFFIX = "Сумма"
CUMULATIVE_PREFIX = "за"

# Total-mart types by currency of their rate.
NAT_RATE_TYPES = (2, 4, 5, 6)
FOR_RATE_TYPES = (3, 7, 8, 9)
TOTALS_TYPES = (2, 3)

# Listing markup of report items.
ITEM_CLASS = "posts-files__item"
TITLE_CLASS = "posts-files__title"


@dataclass(frozen=True)
class Layout:
    """Header rows and first body row of an issued sheet, 0-based from A1."""

    header_rows: tuple[int, ...]
    body_from: int


AGRI = Layout(header_rows=(4, 5, 6), body_from=0)
INDUSTRY = Layout(header_rows=(3, 4), body_from=5)
TOTAL_ISSUED = Layout(header_rows=(3,), body_from=1)
