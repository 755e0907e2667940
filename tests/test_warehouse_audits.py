"""Audits of loaded packages on small made-up loads with odd rows (repeats, NaN, gaps)."""

import datetime as dt

import pytest

from sheetfold.plans import warehouse

D = dt.date
T = dt.datetime(2024, 3, 1, 1, 0)
SCHEMA = (
    "mart string, load_date timestamp, package_id bigint, type int, type_description string, period date, "
    "period_type string, amount double, rate_percentage double"
)
NAN = float("nan")


@pytest.fixture(scope="module")
def loads(spark):
    # made-up warehouse rows for the test
    rows = [
        ("total", T, 1, 1, "Всего", D(2024, 1, 31), "month", 30.0, None),
        ("total", T, 1, 2, "nat", D(2024, 1, 31), "month", 10.0, 5.0),
        ("total", T, 1, 3, "for", D(2024, 1, 31), "month", 20.0, NAN),
        ("total", T, 1, 3, "for", D(2024, 1, 31), "month", 20.0, NAN),
        ("total", T, 1, 2, "nat", D(2024, 3, 31), "month", 11.0, 5.0),
        ("total", T, 2, 1, "Всего", D(2024, 1, 31), "month", 31.0, None),
        ("total", T, 2, 2, "nat", D(2024, 1, 31), "month", 10.004, 5.0),
        ("total", T, 2, 3, "for", D(2024, 1, 31), "month", 20.0, 6.0),
        ("total", T, 2, 2, "nat", D(2024, 2, 29), "month", 12.0, None),
        ("agri", T, 1, 1, "Всего", D(2024, 1, 31), "month", 3.0, None),
        ("agri", T, 1, 2, "a", D(2024, 1, 31), "month", 1.0, None),
        ("agri", T, 1, 4, "b", D(2024, 1, 31), "month", 2.0, None),
        ("agri", T, 1, 1, "Всего", D(2024, 12, 31), "year", 3.0, None),
        ("agri", T, 1, 9, "?", D(2024, 1, 30), "quarter", 1.0, None),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_package_revisions(loads):
    got = {(r.mart, r.package_id, r.type, r.period): (r.change, r.prev_package_id)
           for r in warehouse.package_revisions(loads).collect()}
    assert got == {
        ("total", 2, 1, D(2024, 1, 31)): ("changed", 1),
        ("total", 2, 3, D(2024, 1, 31)): ("changed", 1),
        ("total", 2, 2, D(2024, 2, 29)): ("new", 1),
    }


def test_total_row_audit(loads):
    got = {(r.mart, r.package_id, r.PERIOD): (r.expected, r.status) for r in warehouse.total_row_audit(loads).collect()}
    assert got == {
        ("total", 1, D(2024, 1, 31)): (30.0, "ok"),
        ("total", 2, D(2024, 1, 31)): (30.004, "mismatch"),
        ("agri", 1, D(2024, 1, 31)): (3.0, "ok"),
    }


def test_year_row_audit_flags_unexpected_year(loads):
    got = {(r.mart, r.TYPE, r.PERIOD): r.status for r in warehouse.year_row_audit(loads).collect()}
    assert got == {("agri", 1, D(2024, 12, 31)): "unexpected"}


def test_missing_months(loads):
    got = {(r.mart, r.package_id, r.TYPE, r.PERIOD) for r in warehouse.missing_month_audit(loads).collect()}
    assert got == {("total", 1, 2, D(2024, 2, 29))}


def test_load_validation(spark, loads):
    codes = spark.createDataFrame(
        [("total", t) for t in range(1, 10)] + [("agri", t) for t in range(1, 8)], "mart string, type int"
    )
    got = {(r.mart, r.package_id, r.type, r.period_type, r.reason): r.n
           for r in warehouse.load_validation(loads, codes).collect()}
    assert got == {
        ("total", 1, 3, "month", "nan_value"): 2,
        ("total", 1, 3, "month", "repeated"): 2,
        ("agri", 1, 9, "quarter", "unknown_type"): 1,
        ("agri", 1, 9, "quarter", "not_month_end"): 1,
        ("agri", 1, 9, "quarter", "bad_period_type"): 1,
    }


def test_metrics_and_cleanup(loads):
    m = {(r.mart, r.package_id): r for r in warehouse.load_metrics(loads).collect()}
    assert m[("total", 1)].n_rows == 5 and m[("total", 1)].n_repeated == 1 and m[("total", 1)].n_keys == 4
    assert m[("total", 1)].n_null_rate == 1 and m[("total", 2)].n_null_rate == 1
    assert warehouse.load_duplicate_cleanup(loads).count() == 13
    latest = {(r.mart, r.package_id) for r in warehouse.latest_package_rows(loads).collect()}
    assert latest == {("total", 2), ("agri", 1)}
    values = {(r.mart, r.type, r.period): r.package_id for r in warehouse.latest_values_by_key(loads).collect()}
    assert values[("total", 2, D(2024, 3, 31))] == 1 and values[("total", 2, D(2024, 1, 31))] == 2
