"""Near-duplicate vectors: cross-polytope hashing after fast Hadamard rotations.

A hash rotates a vector at random (signs, then a fast Hadamard transform, three times) and takes the
axis that it then lies closest to. Two such hashes make a bucket of one table. A vector is put into
its own bucket and into those of its next best axes. Pairs in a bucket are checked by cosine; large
buckets are compared in blocks. Links are then counted within the components that they form, where
every pair is compared once, in double precision. Equal vectors are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from sheetfold.llm.components import by_cell, cells, component_ids, runs, saved, spanning_links

TABLES = 8
PROBES = 3
BLOCK = 512  # vectors compared in full


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """The rows of ``x``, padded to a power of two, under one random rotation."""
    n = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    signs = np.random.default_rng(seed)
    for _ in range(3):
        x = x * signs.choice([-1.0, 1.0], n)
        half = 1
        while half < n:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
            half *= 2
        x = x / np.sqrt(n)
    return x


def buckets(x: np.ndarray, table: int) -> np.ndarray:
    """Numbers of the ``PROBES`` best buckets of each unit vector in one table."""
    codes, losses = [], []
    for part in range(2):
        turned = rotate(x, 2 * table + part)
        best = np.argsort(-np.abs(turned), axis=1)[:, :2]
        value = np.take_along_axis(turned, best, 1)
        codes.append(2 * best + (value < 0))
        losses.append(np.abs(value[:, :1]) - np.abs(value))
    n_codes = 4 * x.shape[1]
    both = (codes[0][:, :, None] * n_codes + codes[1][:, None, :]).reshape(len(x), 4)
    loss = (losses[0][:, :, None] + losses[1][:, None, :]).reshape(len(x), 4)
    return np.take_along_axis(both, np.argsort(loss, axis=1, kind="stable")[:, :PROBES], 1) * TABLES + table


def _unit(vectors: list[bytes], kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(float)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _packed(kind: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, kind).tobytes() for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(vectors, pa.binary())], ["id", "label", "vector"])

    return pack


def _placed(kind: str):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            for length in sorted({len(v) for v in vectors}):
                rows = np.array([i for i, v in enumerate(vectors) if len(v) == length])
                x = _unit([vectors[i] for i in rows], kind)
                found = np.concatenate([buckets(x, t) for t in range(TABLES)], 1)
                part = batch.take(pa.array(np.repeat(rows, found.shape[1])))
                lengths = pa.array(np.full(found.size, length))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), lengths, pa.array(found.ravel())], ["id", "label", "length", "bucket"]
                )

    return place


def _similar(table: pa.Table, kind: str, cosine: float) -> np.ndarray:
    side = table.column("side").to_numpy()
    x = _unit(table.column("vector").to_pylist(), kind)
    similar = (x @ x.T >= cosine) & ((side[:, None] != side) | (side == 2))
    np.fill_diagonal(similar, False)
    return similar


def _links(kind: str, cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            ids = table.column("id").to_numpy()
            links = np.array(spanning_links(_similar(table, kind, cosine)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])

    return compare


def _counts(kind: str, cosine: float):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            links = _similar(table, kind, cosine) @ table.column("copies").to_numpy()
            yield pa.RecordBatch.from_arrays([table.column("id").combine_chunks(), pa.array(links)], ["id", "links"])

    return count


def vector_links(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Only vectors of one label and length are compared. A vector that is null, empty or zero, or
    holds a null or non-finite component, or has no label, links with nothing. Other columns than
    vec_id, label and embedding are not read; rows that repeat a vec_id count as copies.
    """
    kind = "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "<f8"
    given = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = given.filter(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    packed = saved(usable.mapInArrow(_packed(kind), usable.select("id", "label").schema.add("vector", "binary")))
    classes = saved(packed.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    single = classes.select(F.col("first").alias("id"), "label", "vector", "copies")

    keys = single.select("id", "label", "vector").mapInArrow(
        _placed(kind), single.select("id", "label").schema.add("length", "long").add("bucket", "long")
    )
    members = saved(keys.select("id", F.xxhash64("label", "length", "bucket").alias("bucket"), F.lit(1).alias("one")))
    met = cells(members, "bucket", "one", BLOCK).select("cell", "side", "id").join(single, "id")
    links = by_cell(met.select("cell", "id", "side", "vector")).mapInArrow(_links(kind, cosine), "a long, b long")
    joined = component_ids(links)

    grouped = saved(joined.join(single, "id").withColumn("one", F.lit(1)))
    compared = by_cell(cells(grouped, "component", "one", BLOCK).select("cell", "id", "side", "vector", "copies"))
    counts = compared.mapInArrow(_counts(kind, cosine), "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        classes.join(counts.join(joined, "id").withColumnRenamed("id", "first"), "first", "left")
        .select("label", "vector", "copies", "links", F.coalesce("component", "first").alias("component"))
    )
    by_id = packed.join(found, ["label", "vector"]).select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component"
    ).dropDuplicates(["id"])
    return (
        given.select("id").join(by_id, "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
