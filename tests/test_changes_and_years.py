"""Change feeds, upserts, choosing among releases and year rollups."""

import datetime as dt

from pyspark.sql import functions as F

from sheetfold.operators.changes import change_feed, upsert
from sheetfold.operators.facts import dedup_first, dedup_last, rollup_years

D = dt.date
SCHEMA = "PERIOD date, TYPE int, ISSUED_MONTH_KZT double, RATE_PERCENTAGE double"


def _feed(spark, prev_rows, cur_rows):
    prev = spark.createDataFrame(prev_rows, SCHEMA)
    cur = spark.createDataFrame(cur_rows, SCHEMA)
    out = change_feed(cur, prev, ["PERIOD", "TYPE"], ["ISSUED_MONTH_KZT", "RATE_PERCENTAGE"])
    return {r.TYPE: r.CHANGE for r in out.collect()}


def test_change_feed_cases(spark):
    p = D(2024, 1, 31)
    prev = [(p, 2, 10.0, 5.0), (p, 3, 10.0, 5.0), (p, 4, 10.0, 5.0), (p, 5, 10.0, None), (p, 6, 10.0, 5.0)]
    cur = [(p, 1, 10.0, 5.0), (p, 2, 10.004, 5.0), (p, 3, 10.0, 5.01), (p, 4, 10.0, None), (p, 5, 10.0, None)]
    assert _feed(spark, prev, cur) == {1: "new", 3: "changed", 4: "changed"}


def test_change_feed_of_equal_inputs_is_empty(spark):
    rows = [(D(2024, 1, 31), t, 1.0 * t, None if t == 1 else 2.0) for t in range(1, 10)]
    assert _feed(spark, rows, rows) == {}


def test_change_feed_without_snapshot_reports_everything(spark):
    rows = [(D(2024, 1, 31), t, 1.0, 2.0) for t in range(1, 4)]
    assert _feed(spark, [], rows) == {1: "new", 2: "new", 3: "new"}


def test_upsert_sources_and_idempotence(spark):
    p = D(2024, 1, 31)
    schema = SCHEMA + ", TYPE_DESCRIPTION string, PACKAGE_ID bigint"
    base = spark.createDataFrame([(p, 1, 1.0, None, "a", 1), (p, 2, 2.0, 3.0, "b", 1), (p, 3, 3.0, 3.0, "c", 1)], schema)
    cur = spark.createDataFrame([(p, 2, 2.0, 3.001, "b", 2), (p, 3, 4.0, 3.0, "c", 2), (p, 4, 5.0, 1.0, "d", 2)], schema)
    vals, carry = ["ISSUED_MONTH_KZT", "RATE_PERCENTAGE"], ["TYPE_DESCRIPTION", "PACKAGE_ID"]
    merged = upsert(base, cur, ["PERIOD", "TYPE"], vals, carry)
    got = {r.TYPE: (r.source, r.PACKAGE_ID, r.ISSUED_MONTH_KZT) for r in merged.collect()}
    assert got == {1: ("kept", 1, 1.0), 2: ("kept", 1, 2.0), 3: ("updated", 2, 4.0), 4: ("inserted", 2, 5.0)}
    again = upsert(merged.drop("source"), cur, ["PERIOD", "TYPE"], vals, carry)
    assert {r.TYPE: r.source for r in again.collect()} == {1: "kept", 2: "kept", 3: "kept", 4: "kept"}


def test_dedup_first_and_last_follow_order(spark):
    df = spark.createDataFrame(
        [("k", 2, 0, 1.0), ("k", 1, 5, 2.0), ("k", 1, 3, 3.0), ("j", 9, 9, 4.0)], "key string, rank int, col int, v double"
    )
    first = {r.key: r.v for r in dedup_first(df, ["key"], ["rank", "col"]).collect()}
    last = {r.key: r.v for r in dedup_last(df, ["key"], ["rank", "col"]).collect()}
    assert first == {"k": 3.0, "j": 4.0}
    assert last == {"k": 1.0, "j": 4.0}
    again = {r.key: r.v for r in dedup_first(dedup_first(df, ["key"], ["rank", "col"]), ["key"], ["rank", "col"]).collect()}
    assert again == first


def _months(spark, spec):
    rows = []
    for file_id, rank, months in spec:
        for m in months:
            rows.append((file_id, rank, D(2024, m, 1), 1, 1.0))
    df = spark.createDataFrame(rows, "file_id string, file_rank bigint, first date, TYPE int, value double")
    return df.select("file_id", "file_rank", F.last_day("first").alias("PERIOD"), "TYPE", "value")


def _agri_rule(df):
    chosen = dedup_first(df, ["PERIOD", "TYPE"], ["file_rank", "file_id"])
    return [r.value for r in rollup_years(chosen, ["TYPE"], rounded=True).collect()]


def _industry_rule(df):
    chosen = dedup_first(df, ["file_id", "PERIOD", "TYPE"], ["file_rank"])
    years = rollup_years(chosen, ["file_id", "file_rank", "TYPE"])
    return [r.value for r in dedup_first(years, ["TYPE", "PERIOD"], ["file_rank", "file_id"]).collect()]


def test_annual_sums(spark):
    full = list(range(1, 13))
    cases = [
        ([("f", 1, full)], [12.0], [12.0]),
        ([("f", 1, full[:11])], [], []),
        ([("f", 1, full[:6]), ("g", 2, full[6:])], [12.0], []),
        ([("f", 1, full), ("g", 2, full)], [12.0], [12.0]),
    ]
    for spec, agri_expected, industry_expected in cases:
        df = _months(spark, spec)
        assert _agri_rule(df) == agri_expected
        assert _industry_rule(df) == industry_expected
