"""Draws the documents that resemble a target collection, by importance weights of hashed word runs.

Every run of words of a text is a feature and falls into one of a fixed number of buckets. A bucket that the
target texts fill more often than the documents do adds to a document's weight, a rarer one takes from it.
Reproducible noise on the weights turns "the highest scores" into a sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.span_checksums import checksums
from sheetfold.sinks.staging import stage

SLICE_BYTES = 4 << 20

# ASCII bytes that belong to words are digits and lower-case letters; so do all bytes of other characters.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of some texts after each other, and the border of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts joined by single spaces, where each begins and ends, and its text."""
    data = _LOWER[data]
    inside = np.append(_IN_WORD[data], False)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edge = borders[:-1][inside[borders[:-1]]]
    begins[edge] = True
    begin = np.flatnonzero(begins)
    ends = inside[:-1] & (~inside[1:] | begins[1:])
    length = np.flatnonzero(ends) + 1 - begin
    # Each word moves right by the number of words before it, which leaves one place for a space.
    start = np.cumsum(length + 1) - length - 1
    joined = np.full(int((length + 1).sum()), 32, np.uint8)
    word = np.cumsum(begins[:-1]) - 1
    at = np.flatnonzero(inside[:-1])
    joined[start[word[at]] + at - begin[word[at]]] = data[at]
    return joined, start, start + length, np.searchsorted(borders, begin, "right") - 1


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: the number of words in each text, then the text and the bucket of every feature."""
    for data, borders in _slices(texts):
        joined, start, end, text = _words(data, borders)
        owners, found = [], []
        for more in range(min(longest, len(start))):
            whole = np.flatnonzero(text[: len(text) - more] == text[more:])
            owners.append(text[whole])
            found.append(checksums(joined, start[whole], end[whole + more]) % np.uint32(buckets))
        n_words = np.bincount(text, minlength=len(borders) - 1)
        nothing = np.zeros(0, np.int64)
        yield n_words, np.concatenate([nothing, *owners]), np.concatenate([nothing, *found]).astype(np.int64)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sums its own before they move."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in _features(batch.column(0), longest, buckets):
                sums += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled])], ["bucket", "n"])

    summed = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in summed.collect():  # at most one row for each bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to its share in the documents, smoothed by one."""
    all_counts, all_target = float(counts.sum() + len(counts)), float(target.sum() + len(target))
    return np.floor(1000 * np.log((target + 1) * all_counts / ((counts + 1) * all_target))).astype(np.int64)


def _weighted(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes, weights = [], [], []
            for n_words, owner, found in _features(batch.column(1), longest, len(gains)):
                words.append(n_words)
                sizes.append(np.bincount(owner, minlength=len(n_words)))
                sums = np.zeros(len(n_words), np.int64)
                np.add.at(sums, owner, gains[found])
                weights.append(sums)
            if words:
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in (words, sizes, weights)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place in the whole order, from 1: ranges are sorted side by side, then told
    how many rows lie before them."""
    ranged = stage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered")
    sizes = ranged.groupBy("part").agg(F.count("*").alias("n"))  # one row for each partition
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranged.withColumn("place", place).join(F.broadcast(before), "part").withColumn("place", F.col("place") + F.col("before"))


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and rank, null for those not drawn.

    Words are runs of digits, letters and all non-ASCII characters, with A-Z in lower case; features are all
    runs of up to ``longest`` words. ``percent`` of the documents with ``min_words`` or more are drawn. Ties go
    to the smaller id. Null and empty texts have no features, weigh nothing and are never drawn. Rows that
    repeat an id are documents of their own; a null id is drawn last among equals. An empty target leaves a
    preference for rare words. Of the columns only doc_id and text (docs) and text (target) are read.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = _weighted(docs, gains, longest).withColumn("score", F.col("weight") + _noise(seed))
    scored = stage(scored.withColumn("fit", F.col("n_words") >= min_words), "scores")
    drawn = scored.filter("fit").count() * percent // 100
    ordered = _numbered(scored, [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")])
    rank = F.when(F.col("fit") & (F.col("place") <= drawn), F.col("place")).cast("long")
    return ordered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
