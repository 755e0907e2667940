"""The monthly replay against one load per month, and the report audits against plain-Python rules."""

import datetime as dt
import math

import pytest

from sheetfold import reports
from sheetfold.operators.facts import first_so_far
from sheetfold.plans.backfill import monthly_backfill
from tests import bruteforce


def test_first_so_far_follows_better_rows(spark):
    rows = [("a", 2, 5, "x"), ("a", 2, 4, "y"), ("a", 3, 9, "late"), ("a", 5, 1, "z"), ("b", 4, 7, "w")]
    df = spark.createDataFrame(rows, "k string, step int, rank int, v string")
    found = {(r.k, r.step): r.v for r in first_so_far(df, ["k"], ["rank"], "step", 6).collect()}
    assert found == {("a", 2): "y", ("a", 3): "y", ("a", 4): "y", ("a", 5): "z", ("a", 6): "z", ("b", 4): "w", ("b", 5): "w", ("b", 6): "w"}


def test_backfill_equals_one_load_a_month(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    cells, landed, codes = bruteforce.load(base)
    rows = monthly_backfill(spark, base, str(tmp_path)).collect()
    found, packages = {}, {}
    for r in rows:
        found.setdefault((r.mart, r.run_month), {})[(r.TYPE, r.PERIOD, r.PERIOD_TYPE)] = (r.amount, r.rate)
        packages.setdefault(r.mart, set()).add((r.run_month, r.PACKAGE_ID))
    assert sum(map(len, found.values())) == len(rows)

    landed = landed.assign(month=landed.landed_at.dt.date.map(lambda d: d.replace(day=1)))
    months = sorted(set(landed.month))
    for mart, numbered in packages.items():
        first = months.index(min(numbered)[0])
        assert sorted(numbered) == [(m, i + 1) for i, m in enumerate(months[first:])], mart
    for month in {*months[:: max(1, len(months) // 6)], months[-1]}:
        seen = landed[landed.month <= month]
        expected = {
            "agri": {(t, p, k): (v, None) for (p, t, k), v in bruteforce.agri_mart(cells, seen, codes).items()},
            "industry": {key: (v, None) for key, v in bruteforce.industry_mart(cells, seen, codes).items()},
            "total": {(t, p, "month"): v for (p, t), v in bruteforce.total_mart(cells, seen, codes).items()},
        }
        for mart, values in expected.items():
            got = found.get((mart, month), {})
            assert got.keys() == values.keys(), (mart, month)
            for key, pair in values.items():
                assert all(a == b or math.isclose(a, b, abs_tol=1e-6) for a, b in zip(got[key], pair, strict=True)), (mart, month, key)


def test_a_repeated_backfill_replaces_its_packages(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    once = monthly_backfill(spark, base, str(tmp_path)).count()
    assert monthly_backfill(spark, base, str(tmp_path)).count() == once > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_totals(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = bruteforce.published_totals(*bruteforce.load(base))
    rows = reports.published_total_audit(spark, base).collect()
    found = {(r.mart, r.file_id, r.TYPE, r.PERIOD): (r.published, r.computed, r.n_months, r.status) for r in rows}
    assert len(found) == len(rows) and found.keys() == expected.keys()
    for key, (value, total, n, status) in expected.items():
        assert found[key][0] == value and found[key][2:] == (n, status), key
        assert total is None and found[key][1] is None or math.isclose(found[key][1], total, rel_tol=1e-9), key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_by_reason(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = reports.mart_rejects_by_reason(spark, base).collect()
    found = {(r.mart, r.reason): (r.n_files, r.n_columns, r.n_cells) for r in rows if r.mart != "total"}
    assert found == bruteforce.reject_counts(*bruteforce.load(base))


def test_cumulative_labels(spark):
    from pyspark.sql import functions as F

    from sheetfold.functions import cumulative_period

    labels = {
        "за 2024": dt.date(2024, 12, 31), "за январь-март 2023": dt.date(2023, 3, 31), "за Январь-Февраль 2024": dt.date(2024, 2, 29),
        "за январь 2024": None, "за январь-мартобрь 2024": None, "01.24": None, None: None,
    }
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    assert {r[0]: r[1] for r in df.select("label", cumulative_period(F.col("label"))).collect()} == labels
