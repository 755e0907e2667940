"""Exact k-means over integer vectors that looks at few centroids per vector.

Every vector remembers its nearest and second-nearest centroid with a bound on its distance from each. As
long as the bounds show that a moved centroid cannot have changed the order, the vector is settled. For the
others the search begins at the closer of the two and goes through that centroid's neighbours by distance. It
ends at the first neighbour outside a ball that shrinks with every closer centroid found. Bounds are floating
point numbers with a margin; the centroids left are compared in integers, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.sinks.staging import Scratch

MARGIN = 1e-9
LARGEST = 1 << 27  # size of an integer component: squared distances of 64 such components fit 64 bits
FAR = np.iinfo(np.int64).max
STATE = "vec_id long, vector array<int>, near int, second int, upper double, lower double"


def integer_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """vec_id and vector: ``floor(scale * x)`` of every component x, for vectors that can be clustered."""
    scaled = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    small = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    usable = vectors.filter((F.size("embedding") == dims) & small)
    return usable.select(F.col("vec_id").cast("long"), scaled.cast("array<int>").alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest digests with the seed, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(digest, "vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    difference = x - y
    return np.einsum("ij,ij->i", difference, difference)


class Centroids:
    """Centroids of one round with their distances, and how far each has moved since the round before."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None):
        self.places = places
        k = len(places)
        apart = np.sqrt(np.stack([_squared(places, p) for p in places]).astype(float))
        others = ~np.eye(k, dtype=bool)
        self.neighbours = np.argsort(np.where(others, apart, -1), axis=1, kind="stable")[:, 1:]
        self.apart = np.take_along_axis(apart, self.neighbours, 1)
        self.half_gap = self.apart[:, 0] / 2 if k > 1 else np.full(1, np.inf)
        moved = np.sqrt(_squared(places, places if before is None else before).astype(float))
        self.moved = moved
        self.others_moved = np.where(others, moved, 0).max(1)

    def assign(self, x: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Brings the remembered centroids and bounds of the vectors ``x`` up to date, in place."""
        upper += self.moved[near]
        lower -= self.others_moved[near]

        def unsettled(rows: np.ndarray) -> np.ndarray:
            clear = np.maximum(lower[rows], self.half_gap[near[rows]])
            return rows[~(upper[rows] * (1 + MARGIN) + MARGIN < clear)]

        rows = unsettled(np.arange(len(x)))
        upper[rows] = np.sqrt(_squared(x[rows], self.places[near[rows]]))
        rows = unsettled(rows)
        if len(rows):
            near[rows], second[rows], upper[rows], lower[rows] = self._search(x[rows], near[rows], second[rows])

    def _search(self, x: np.ndarray, best: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        best_distance = _squared(x, self.places[best])
        second_distance = np.where(best == second, FAR, _squared(x, self.places[second]))

        def swap(rows: np.ndarray) -> None:
            """Puts the closer centroid first; of equally close ones, that with the smaller number."""
            a, b = best_distance[rows], second_distance[rows]
            rows = rows[(b < a) | ((b == a) & (second[rows] < best[rows]))]
            best[rows], second[rows] = second[rows], best[rows]
            best_distance[rows], second_distance[rows] = second_distance[rows], best_distance[rows]

        swap(np.arange(len(x)))
        start, radius = best.copy(), np.sqrt(best_distance)
        rows = np.arange(len(x))
        for step in range(len(self.places) - 1):
            ball = (radius[rows] + np.sqrt(second_distance[rows])) * (1 + MARGIN) + MARGIN
            rows = rows[self.apart[start[rows], step] <= ball]
            if not len(rows):
                break
            found = self.neighbours[start[rows], step]
            new = found != second[rows]
            seen, found = rows[new], found[new]
            distance = _squared(x[seen], self.places[found])
            known = second_distance[seen]
            closer = (distance < known) | ((distance == known) & (found < second[seen]))
            seen = seen[closer]
            second[seen], second_distance[seen] = found[closer], distance[closer]
            swap(seen)
        return best, second, np.sqrt(best_distance), np.sqrt(second_distance)


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    x = batch.column(1).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
    return x, *(batch.column(i).to_numpy().copy() for i in range(2, 6))


def _assigned(state: DataFrame, centroids: Centroids) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, *remembered = _arrays(batch)
                centroids.assign(x, *remembered)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, remembered)], batch.schema.names)

    return state.mapInArrow(assign, STATE)


def _measured(state: DataFrame, centroids: Centroids) -> DataFrame:
    """vec_id, cluster and squared distance after one last assignment."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, near, *bounds = _arrays(batch)
                centroids.assign(x, near, *bounds)
                distance = _squared(x, centroids.places[near])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(near), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return state.mapInArrow(measure, "vec_id long, cluster int, distance long")


def _means(state: DataFrame, places: np.ndarray) -> np.ndarray:
    """The componentwise mean of each cluster's vectors, rounded down; empty clusters keep their place."""
    sums = [F.sum(F.col("vector")[i]).alias(str(i)) for i in range(places.shape[1])]
    means = places.copy()
    for row in state.groupBy("near").agg(F.count("*").alias("n"), *sums).collect():  # one row for each cluster
        means[row["near"]] = [row[str(i)] // row["n"] for i in range(places.shape[1])]
    return means


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """One row per clustered vector: vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    Vectors that are null, have another length than ``dims``, or hold a null or non-finite component or one of
    ``LARGEST / scale`` or more in size, are left out. Ties go to the centroid with the smaller number. Repeated
    rows and ids are vectors of their own. With fewer than ``k`` vectors each begins as a centroid; with none the
    result is empty. Other columns than vec_id and embedding are not read.
    """
    spark = vectors.sparkSession
    usable = integer_vectors(vectors, dims, scale)
    places = first_centroids(usable, k, seed)
    if not len(places):
        return usable.selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256"
        )
    start = {"near": F.lit(0), "second": F.lit(min(1, len(places) - 1)), "upper": F.lit(float("inf")), "lower": F.lit(0.0)}
    state, before = usable.withColumns(start), None
    scratch = Scratch(spark, "clusters")
    for number in range(rounds):
        state = scratch.stage(_assigned(state, Centroids(places, before)), f"round-{number}")
        if number:
            scratch.remove(f"round-{number - 1}")
        places, before = _means(state, places), places
    measured = scratch.stage(_measured(state, Centroids(places, before)), "measured")
    if rounds:
        scratch.remove(f"round-{rounds - 1}")

    sums = {r["cluster"]: r["sum"] for r in measured.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in places.tolist()]
    clusters = spark.createDataFrame(
        [(c, n, sum(sums.values()), digests[c]) for c, n in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return measured.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
