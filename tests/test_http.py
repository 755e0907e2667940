"""Fetching URLs in executors, on local files only."""

import time

import pandas as pd
from pyspark import TaskContext

from sheetfold.sources.http import _fetch_batches, fetch_urls


def test_fetch_file_urls(spark, tmp_path):
    page = tmp_path / "page.html"
    page.write_bytes("<a href='/upload/docs/r.xlsx'>r</a>".encode())
    urls = spark.createDataFrame([(page.as_uri(),), ((tmp_path / "missing.html").as_uri(),), (page.as_uri(),)], "url string")
    rows = {r.url: r for r in fetch_urls(urls, timeout=5, partitions=2).collect()}
    assert len(rows) == 2
    ok = rows[page.as_uri()]
    assert ok.body == page.read_bytes() and ok.error is None
    bad = rows[(tmp_path / "missing.html").as_uri()]
    assert bad.body is None and bad.error and bad.status is None


def test_injected_fetcher(spark):
    def fake(url, timeout):
        if url.endswith("/boom"):
            raise TimeoutError("timed out")
        # made-up response for the test
        return 200, "text/html; charset=utf-8", None, b"<html></html>"

    urls = spark.createDataFrame([("https://h.example/a",), ("https://h.example/boom",)], "url string")
    rows = {r.url: (r.status, r.error) for r in fetch_urls(urls, fetcher=fake).collect()}
    assert rows == {"https://h.example/a": (200, None), "https://h.example/boom": (None, "TimeoutError: timed out")}


def test_one_host_is_spread_over_tasks(spark):
    def fake(url, timeout):
        return 200, str(TaskContext.get().partitionId()), None, b"made up"

    urls = spark.createDataFrame([(f"https://h.example/{i}",) for i in range(200)], "url string")
    tasks = pd.Series([r.content_type for r in fetch_urls(urls, fetcher=fake, partitions=4).collect()]).value_counts()
    assert len(tasks) == 4 and tasks.min() >= 25


def test_results_are_handed_on_one_by_one_and_hosts_are_paced():
    asked = []

    def fake(url, timeout):
        asked.append((url, time.monotonic()))
        return 200, "text/html", None, b"made up"

    urls = pd.DataFrame({"url": ["https://a.example/1", "https://b.example/1", "https://a.example/2"]})
    results = _fetch_batches(fake, 1.0, pause=0.3)(iter([urls]))
    for n in range(1, 4):
        assert len(next(results)) == 1 and len(asked) == n
    times = dict(asked)
    assert times["https://a.example/2"] - times["https://a.example/1"] >= 0.3
    assert times["https://b.example/1"] - times["https://a.example/1"] < 0.3
