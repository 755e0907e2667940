"""Fetching report URLs inside executors.

``fetch_urls`` turns a table of URLs into fetch results with the same columns as the stored
fetch log (status, content type and disposition, body, error). URLs are spread evenly over tasks, also
those of a single host; each task fetches its URLs one by one with a timeout and hands every result on
before the next, so it holds one body at a time. A failed URL becomes a row with an error instead of
stopping the job. With a ``pause``, all tasks together leave that time between requests to a host. A custom ``fetcher`` can replace the standard
library client (for authentication, proxies or tests).
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = (
    "url string, requested_at timestamp_ntz, status int, content_type string, content_disposition string, "
    "body binary, error string"
)
Fetcher = Callable[[str, float], tuple[int | None, str | None, str | None, bytes | None]]


def urllib_fetcher(url: str, timeout: float):
    """``(status, content_type, content_disposition, body)`` of one GET with the standard library."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            headers = resp.headers
            return getattr(resp, "status", 200) or 200, headers.get("Content-Type"), headers.get(
                "Content-Disposition"), resp.read()
    except urllib.error.HTTPError as exc:
        return exc.code, exc.headers.get("Content-Type"), exc.headers.get("Content-Disposition"), exc.read()


COLUMNS = ["url", "requested_at", "status", "content_type", "content_disposition", "body", "error"]


def _fetch_batches(fetcher: Fetcher, timeout: float, pause: float):
    """Fetches URL by URL; ``pause`` is the time between two requests of this task to one host."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_at: dict[str, float] = {}
        for batch in batches:
            for url in batch["url"]:
                host = url.split("/")[2] if url.count("/") > 1 else ""
                time.sleep(max(0.0, free_at.get(host, 0.0) - time.monotonic()))
                free_at[host] = time.monotonic() + pause
                at = dt.datetime.now().replace(microsecond=0)
                try:
                    row = (url, at, *fetcher(url, timeout), None)
                except Exception as exc:
                    row = (url, at, None, None, None, None, f"{type(exc).__name__}: {exc}")
                yield pd.DataFrame([row], columns=COLUMNS)

    return run


def fetch_urls(urls: DataFrame, timeout: float = 30.0, fetcher: Fetcher | None = None, partitions: int = 16,
               pause: float = 0.0) -> DataFrame:
    """Fetch every distinct ``url`` of ``urls`` with ``partitions`` tasks; one result row per URL."""
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    # Ranges of a hash hold equal numbers of URLs, and a fixed number of them is never merged.
    dealt = distinct.repartitionByRange(partitions, F.xxhash64("url"))
    return dealt.mapInPandas(_fetch_batches(fetcher or urllib_fetcher, timeout, pause * partitions), FETCH_SCHEMA)
