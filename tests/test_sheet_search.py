"""How sheets are found and their headers filled on large tables."""

from sheetfold.operators.cells import fill_headers, sheet_roles
from sheetfold.plans.agri import agri_files, read_agri
from sheetfold.sources.tables import read_table


def test_sheets_are_found_without_sorting_all_cells(spark, sf0001):
    plan = sheet_roles(read_table(spark, sf0001, "sheet_cells"))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange"):]


def test_columns_of_few_sheets_are_filled_in_many_tasks(spark, sf0001):
    report = read_agri(read_table(spark, sf0001, "sheet_cells"), agri_files(read_table(spark, sf0001, "landed_files")))
    plan = fill_headers(report.cells, report.sheets, (4, 5, 6))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
