"""Hand-derived report grids and the mart rows they must give."""

import datetime as dt

import pytest

from sheetfold.plans import agri, industry, total
from sheetfold.sources.tables import read_table
from tests.grids import AGRI_GRID, INDUSTRY_GRID, TOTAL_ISSUED_GRID, TOTAL_RATES_GRID, cells_df, files_df

LOAD = dt.datetime(2027, 1, 1, 1, 0, 0)
D = dt.date


@pytest.fixture(scope="module")
def codes(spark, sf0001):
    return read_table(spark, sf0001, "series_codes")


def test_agri_grid(spark, codes):
    cells = cells_df(spark, [("a1", 1, [("Содержание", {(0, 0): "x"}), ("Выдано", AGRI_GRID)])])
    out = agri.agri_mart(cells, files_df(spark, [("a1", 1)]), codes, LOAD, 3)
    got = {(r.PERIOD, r.TYPE, r.PERIOD_TYPE): r.AGRICULTURAL_INDUSTRY for r in out.collect()}
    assert got == {
        (D(2024, 1, 31), 1, "month"): 1244.5, (D(2024, 1, 31), 2, "month"): 1234.5,
        (D(2024, 1, 31), 3, "month"): 10.0, (D(2024, 1, 31), 4, "month"): 0.0,
        (D(2024, 2, 29), 1, "month"): 205.13, (D(2024, 2, 29), 2, "month"): 200.13,
        (D(2024, 2, 29), 3, "month"): 5.0,
    }
    assert {r.PACKAGE_ID for r in out.collect()} == {3}
    assert out.columns == agri.COLUMNS


def test_agri_spacer_column_is_ignored(spark, codes):
    grid = dict(AGRI_GRID)
    # shift February one column right, leaving column 5 as a blank spacer with no header cell
    moved = {}
    for (r, c), v in grid.items():
        moved[(r, c + 1 if c >= 5 else c)] = v
    cells = cells_df(spark, [("a1", 1, [("Выдано", moved)])])
    out = agri.agri_mart(cells, files_df(spark, [("a1", 1)]), codes, LOAD, 1)
    got = {(r.PERIOD, r.TYPE): r.AGRICULTURAL_INDUSTRY for r in out.collect()}
    assert got[(D(2024, 1, 31), 4)] == 0.0
    assert got[(D(2024, 2, 29), 2)] == 200.13


def test_agri_lowest_rank_wins_per_key(spark, codes):
    revised = dict(AGRI_GRID)
    revised[(7, 2)] = 11
    cells = cells_df(spark, [("old", 2, [("Выдано", AGRI_GRID)]), ("new", 1, [("Выдано", revised)])])
    out = agri.agri_mart(cells, files_df(spark, [("old", 2), ("new", 1)]), codes, LOAD, 1)
    got = {(r.PERIOD, r.TYPE): r.AGRICULTURAL_INDUSTRY for r in out.collect()}
    assert got[(D(2024, 1, 31), 3)] == 11.0
    assert got[(D(2024, 1, 31), 1)] == 1245.5


def test_industry_grid(spark, codes):
    cells = cells_df(spark, [("i1", 1, [("Выдано", INDUSTRY_GRID)])])
    files = files_df(spark, [("i1", 1)])
    out = industry.industry_mart(cells, files, codes, LOAD, 2)
    got = {(r.TYPE, r.TYPE_DESCRIPTION, r.PERIOD, r.PERIOD_TYPE): r.ISSUED_LOAN_SUM for r in out.collect()}
    assert got == {
        (1, "Обрабатывающая промышленность", D(2024, 1, 31), "month"): 100.5,
        (1, "Обрабатывающая промышленность", D(2024, 2, 29), "month"): 110.0,
        (3, "Транспорт и складирование", D(2024, 2, 29), "month"): 40.0,
    }
    assert out.columns == industry.COLUMNS
    every = industry.industry_mart(cells, files, codes, LOAD, 1, complete_years=False)
    years = {(r.TYPE, r.PERIOD): r.ISSUED_LOAN_SUM for r in every.collect() if r.PERIOD_TYPE == "year"}
    assert years == {(1, D(2024, 12, 31)): 210.5, (3, D(2024, 12, 31)): 40.0}


def test_industry_names_make_repeats_unique(spark):
    cells = cells_df(spark, [("i1", 1, [("Выдано", INDUSTRY_GRID)])])
    report = industry.read_industry(cells, files_df(spark, [("i1", 1)]))
    names = {r.col: (r.name, r.amount) for r in industry.industry_names(report).collect()}
    assert names[0] == ("col_0", False)
    assert names[2] == ("01.24_Сумма", True)
    assert names[3] == ("02.24*_Сумма", True)
    assert names[4] == ("02.24*_Сумма_1", False)
    assert names[5] == ("за 2024_Сумма", False)


def test_industry_text_amount_drops_the_file(spark, codes):
    grid = dict(INDUSTRY_GRID)
    grid[(5, 3)] = "н/д"
    cells = cells_df(spark, [("i1", 1, [("Выдано", grid)]), ("i2", 2, [("Выдано", INDUSTRY_GRID)])])
    out = industry.industry_mart(cells, files_df(spark, [("i1", 1), ("i2", 2)]), codes, LOAD, 1)
    got = {(r.TYPE, r.PERIOD): r.ISSUED_LOAN_SUM for r in out.collect()}
    assert got[(1, D(2024, 2, 29))] == 110.0
    facts = industry.industry_file_facts(industry.read_industry(cells, files_df(spark, [("i1", 1), ("i2", 2)])), codes)
    assert {r.file_id for r in facts.collect()} == {"i2"}


def test_industry_bad_month_rejects_only_the_column(spark, codes):
    grid = dict(INDUSTRY_GRID)
    grid[(3, 3)] = "13.24"
    cells = cells_df(spark, [("i1", 1, [("Выдано", grid)])])
    out = industry.industry_mart(cells, files_df(spark, [("i1", 1)]), codes, LOAD, 1)
    got = {(r.TYPE, r.PERIOD) for r in out.collect()}
    assert got == {(1, D(2024, 1, 31))}


def _total_cells(spark):
    return cells_df(spark, [("t1", 1, [("Выдано", TOTAL_ISSUED_GRID), ("Ставки", TOTAL_RATES_GRID)])])


def test_total_grid(spark, codes):
    out = total.total_mart(_total_cells(spark), files_df(spark, [("t1", 1)]), codes, LOAD, 4)
    got = {(r.PERIOD, r.TYPE): (r.ISSUED_MONTH_KZT, r.RATE_PERCENTAGE) for r in out.collect()}
    assert got == {
        (D(2024, 12, 31), 1): (120.0, None), (D(2024, 12, 31), 2): (100.0, 19.5),
        (D(2024, 12, 31), 3): (20.0, 7.0), (D(2024, 12, 31), 4): (30.0, 19.5),
        (D(2024, 12, 31), 7): (5.0, 7.0),
        (D(2025, 1, 31), 2): (110.0, 20.0), (D(2025, 1, 31), 4): (33.0, 20.0), (D(2025, 1, 31), 7): (6.0, 6.5),
    }
    assert out.columns == total.COLUMNS


def test_total_notebook_variant(spark, codes):
    out = total.total_mart(_total_cells(spark), files_df(spark, [("t1", 1)]), codes, LOAD, 1,
                           period_mode="strict", rates="static", latest_release=True)
    got = {(r.PERIOD, r.TYPE): (r.ISSUED_MONTH_KZT, r.RATE_PERCENTAGE) for r in out.collect()}
    assert got == {
        (D(2024, 12, 31), 1): (120.0, None), (D(2024, 12, 31), 2): (100.0, 18.0),
        (D(2024, 12, 31), 3): (20.0, 6.0), (D(2024, 12, 31), 4): (30.0, 18.0),
        (D(2024, 12, 31), 7): (5.0, 6.0),
    }


def test_total_missing_totals_row_reads_zero(spark, codes):
    grid = {k: v for k, v in TOTAL_ISSUED_GRID.items() if k[0] != 5}
    cells = cells_df(spark, [("t1", 1, [("Выдано", grid), ("Ставки", TOTAL_RATES_GRID)])])
    out = total.total_mart(cells, files_df(spark, [("t1", 1)]), codes, LOAD, 1)
    got = {(r.PERIOD, r.TYPE): r.ISSUED_MONTH_KZT for r in out.collect()}
    assert got[(D(2024, 12, 31), 1)] == 0.0
    assert got[(D(2024, 12, 31), 2)] == 0.0
    assert got[(D(2025, 1, 31), 3)] == 0.0


def test_total_text_amount_is_rejected_alone(spark, codes):
    grid = dict(TOTAL_ISSUED_GRID)
    grid[(6, 2)] = "н/д"
    cells = cells_df(spark, [("t1", 1, [("Выдано", grid), ("Ставки", TOTAL_RATES_GRID)])])
    files = files_df(spark, [("t1", 1)])
    got = {(r.PERIOD, r.TYPE) for r in total.total_mart(cells, files, codes, LOAD, 1).collect()}
    assert (D(2024, 12, 31), 4) not in got
    assert (D(2024, 12, 31), 7) in got and (D(2025, 1, 31), 4) in got
    rejects = total.total_rejects(total.read_total(cells, files), codes).collect()
    assert [(r.row, r.col, r.reason) for r in rejects] == [(6, 2, "text_value")]
