"""Jobs with side effects: package appends, change feeds with snapshots, exports, streams."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sheetfold import reports
from sheetfold.plans import jobs, warehouse
from sheetfold.sinks.files import read_csv, read_snapshot, write_csv, write_snapshot
from sheetfold.sources.tables import read_table
from sheetfold.streaming import jobs as streaming
from sheetfold.streaming.state_table import read_state, upsert_batches
from tests.helpers import rows_of

LOAD = dt.datetime(2027, 1, 1, 1, 0, 0)


@pytest.fixture(scope="module")
def loads(spark, sf0001):
    return read_table(spark, sf0001, "mart_loads")


def test_two_loads_give_consecutive_packages(spark, sf0001, loads, tmp_path):
    target = str(tmp_path / "dwh")
    first = jobs.run_load(spark, sf0001, "industry", target, LOAD)
    second = jobs.run_load(spark, sf0001, "industry", target, LOAD)
    history = warehouse.next_package_ids(loads).where("mart = 'industry'").first()[1]
    assert first.status == "loaded" and first.package_id == history
    assert second.package_id == first.package_id + 1
    stored = spark.read.parquet(f"{target}/industry")
    per_package = {r.PACKAGE_ID: r["count"] for r in stored.groupBy("PACKAGE_ID").count().collect()}
    assert per_package == {first.package_id: first.n_loaded, second.package_id: second.n_loaded}
    assert stored.where(F.isnan("ISSUED_LOAN_SUM")).count() == 0
    assert os.path.isdir(f"{target}/rejects")


def test_change_feed_runs_three_times(spark, sf0001, tmp_path):
    out = str(tmp_path / "feed")
    snaps = str(tmp_path / "snap")
    first = jobs.run_total_change_feed(spark, sf0001, f"{out}/1", snaps, LOAD)
    second = jobs.run_total_change_feed(spark, sf0001, f"{out}/2", snaps, LOAD)
    third = jobs.run_total_change_feed(spark, sf0001, f"{out}/3", snaps, LOAD)
    assert first["status"] == "written"
    assert second["n_new"] == 0 and second["n_changed"] == 0
    assert third["snapshot"].endswith("v=3")
    snap = spark.read.option("header", True).csv(third["snapshot"])
    assert {"PERIOD", "TYPE"} <= set(snap.columns)


def test_missing_empty_and_header_only_snapshots(spark, tmp_path):
    from sheetfold.sinks.files import read_snapshot

    schema = jobs.MART_SCHEMAS["total"]
    assert read_snapshot(spark, str(tmp_path / "absent"), schema).count() == 0
    empty = tmp_path / "empty" / "v=1"
    empty.mkdir(parents=True)
    (empty / "_SUCCESS").write_text("")
    (empty / "part-0.csv").write_text("")
    assert read_snapshot(spark, str(tmp_path / "empty"), schema).count() == 0
    header = tmp_path / "header" / "v=1"
    header.mkdir(parents=True)
    (header / "_SUCCESS").write_text("")
    (header / "part-0.csv").write_text(
        "LOAD_DATE,PACKAGE_ID,TYPE,TYPE_DESCRIPTION,ISSUED_MONTH_KZT,RATE_PERCENTAGE,PERIOD\n"
    )
    assert read_snapshot(spark, str(tmp_path / "header"), schema).count() == 0


def test_csv_export_round_trip(spark, sf0001, tmp_path):
    back = jobs.export_mart_csv(spark, sf0001, str(tmp_path / "csv"))
    assert rows_of(back) == rows_of(reports.latest_package_rows(spark, sf0001))


def test_streaming_latest_values_match_batch_and_resume(spark, sf0001, tmp_path):
    source = f"{sf0001}/mart_loads.parque[t]"
    root = str(tmp_path / "latest")
    first = streaming.streaming_latest_values(spark, source, state_root=root)
    expected = rows_of(reports.latest_values_by_key(spark, sf0001))
    assert rows_of(first) == expected
    again = streaming.streaming_latest_values(spark, source, state_root=root)
    assert rows_of(again) == expected


def test_streaming_landing_matches_batch(spark, sf0001, tmp_path):
    source = f"{sf0001}/fetched_docs.parque[t]"
    got = streaming.streaming_landing(spark, source, state_root=str(tmp_path / "landing"))
    batch = streaming.first_workbook_downloads(read_table(spark, sf0001, "fetched_docs"))
    assert rows_of(got) == rows_of(batch)


def test_streaming_order_does_not_matter(spark, sf0001, tmp_path):
    loads = read_table(spark, sf0001, "mart_loads")
    src = tmp_path / "shuffled"
    # the same rows split into many files in a scrambled order, read one file per batch
    loads.orderBy(F.xxhash64("type", "period", "package_id")).repartition(6).write.parquet(str(src))
    got = streaming.streaming_latest_values(spark, str(src), state_root=str(tmp_path / "s"), files_per_trigger=1)
    assert rows_of(got) == rows_of(reports.latest_values_by_key(spark, sf0001))


def test_many_small_files_are_one_batch(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "mart_loads").repartition(6).write.parquet(str(tmp_path / "loads"))
    got = streaming.streaming_latest_values(spark, str(tmp_path / "loads"), state_root=str(tmp_path / "s"))
    assert rows_of(got) == rows_of(reports.latest_values_by_key(spark, sf0001))
    assert [p.name for p in (tmp_path / "s/state/changes").glob("v=*")] == ["v=0"]


def test_monthly_refresh_runs_each_mart(spark, sf0001, tmp_path):
    out = jobs.monthly_refresh(spark, sf0001, str(tmp_path / "dwh"), LOAD).collect()
    assert [r.mart for r in out] == ["agri", "industry", "total"]
    assert [r.status for r in out] == ["loaded"] * 3


def test_landing_is_idempotent(spark, sf001, tmp_path):
    landing, register = str(tmp_path / "landing"), str(tmp_path / "register")
    first = jobs.run_report_landing(spark, sf001, landing, register, LOAD)
    files = sorted(p.name for p in Path(landing).rglob("*.*"))
    second = jobs.run_report_landing(spark, sf001, landing, register, LOAD)
    assert first["landed"] == len(files) and second["landed"] == 0
    assert sorted(p.name for p in Path(landing).rglob("*.*")) == files
    reg = spark.read.parquet(register)
    assert reg.count() == len(files) == reg.select("file_id").distinct().count()
    assert all(name.endswith("_20270101.xlsx") for name in files)


def test_all_years_csv(spark, sf0001, tmp_path):
    out = jobs.export_all_years(spark, sf0001, str(tmp_path / "csv"), LOAD)
    back = jobs.read_csv(spark, out["industry"], jobs.MART_SCHEMAS["industry"])
    assert rows_of(back) == rows_of(reports.industry_lending_all_years(spark, sf0001, LOAD))


def test_rewrite_cells_without_repeats(spark, sf0001, tmp_path):
    out = jobs.rewrite_cells_without_repeats(spark, sf0001, str(tmp_path / "cells"))
    cells = read_table(spark, sf0001, "sheet_cells")
    key = ["file_id", "sheet_idx", "row", "col"]
    assert out.count() == cells.select(*key).distinct().count() == out.select(*key).distinct().count()
    assert rows_of(out.select(*cells.columns)) == rows_of(cells.distinct())


def test_streaming_state_appends_changed_keys_and_merges_now_and_then(spark, tmp_path):
    root, schema = str(tmp_path), "k string, v bigint"
    write = upsert_batches(root, ["k"], schema, merge_every=3)
    batches = [{"a": 1, "b": 1}, {"b": 2}, {"c": 3}, {"a": 4}, {}, {"d": 6, "b": 6}, {"a": 7}]
    expected = {}
    for n, rows in enumerate(batches):
        for _ in range(2):  # a batch replayed after a stop changes nothing
            write(spark.createDataFrame(list(rows.items()), schema), n)
        expected |= rows
        assert {r.k: r.v for r in read_state(spark, root, schema, ["k"]).collect()} == expected
        assert spark.read.schema(schema).parquet(f"{root}/changes/v={n}").count() == len(rows)
    assert {p.name for p in (tmp_path / "whole").iterdir()} == {"v=2", "v=5"}


def test_csv_keeps_spaces_line_breaks_empty_texts_and_fractions(spark, tmp_path):
    rows = [(1, " a ", dt.datetime(2024, 1, 2, 3, 4, 5, 678901)), (2, "", None), (3, None, None), (4, 'two\nlines, "quoted" \\ end', None), (5, "\\N", None), (6, '""', None)]
    given = spark.createDataFrame(rows, "id int, text string, at timestamp_ntz")
    write_csv(given, str(tmp_path / "csv"))
    lines = "".join(part.read_text() for part in (tmp_path / "csv").glob("*.csv")).splitlines()
    assert '2,"",' in lines and "3,," in lines  # only the null is an empty field
    assert rows_of(read_csv(spark, str(tmp_path / "csv"), given.schema)) == rows_of(given)


def test_snapshots_and_states_on_a_storage_address(spark, sf0001, tmp_path):
    rows = spark.range(3)
    assert [write_snapshot(rows, f"file://{tmp_path}/snap")[-3:] for _ in range(2)] == ["v=1", "v=2"]
    assert read_snapshot(spark, f"file://{tmp_path}/snap", rows.schema).count() == 3
    state = streaming.streaming_latest_values(spark, f"{sf0001}/mart_loads.parque[t]", state_root=f"file://{tmp_path}/state")
    assert state.count() == reports.latest_values_by_key(spark, sf0001).count() > 0
