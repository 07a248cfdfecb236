"""K-means on an integer grid, with exact results.

Every component ``x`` becomes the integer ``floor(scale * x)``, so distances, sums and
floored means are exact and no result depends on how rows are spread over tasks.

Each round builds a vantage-point tree over the centroids and broadcasts it. A vector
visits the tree's nodes best first, nearest bound first, and stops once no open node can
hold a centroid as near as the best one found. Bounds are compared inclusively, with room
for rounding, and distances to centroids are integers, so ties go to the smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF = 4  # centroids in a leaf
BLOCK = 1 << 18  # vectors times nodes searched together
LARGEST = 1 << 26  # of a component, so that squared distances fit 63 bits
FAR = np.iinfo(np.int64).max


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    difference = vectors - point
    return np.einsum("ij,ij->i", difference, difference)


class VantageTree:
    """Centroids by their distance from vantage points, which are centroids themselves.

    A node holds some centroids outright: its vantage point, or all of a leaf. ``children``
    lists its subtrees, each with the smallest and largest distance from the vantage point.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.own: list[list[int]] = []
        self.children: list[list[tuple[int, float, float]]] = []
        if len(centroids):
            self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.own)
        self.own.append(members.tolist())
        self.children.append([])
        if len(members) > LEAF:
            self.own[node] = [int(members[0])]
            distance = np.sqrt(squared_distances(self.centroids[members[1:]], self.centroids[members[0]]))
            order = np.argsort(distance, kind="stable")
            for part in np.array_split(order, 2):
                child = self._grow(members[1:][part])
                self.children[node].append((child, distance[part[0]], distance[part[-1]]))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and the squared distance to it."""
        found = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        step = max(1, BLOCK // len(self.own))
        for at in range(0, len(vectors), step):
            for whole, part in zip(found, self._search(vectors[at:at + step])):
                whole[at:at + step] = part
        return found

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, distance = np.full(len(vectors), -1), np.full(len(vectors), FAR)
        bounds = np.full((len(vectors), len(self.own)), np.inf)  # of the nodes each vector has yet to visit
        bounds[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            node = bounds[rows].argmin(axis=1)
            open_ = bounds[rows, node] <= np.sqrt(distance[rows])
            rows, node = rows[open_], node[open_]
            for number in np.unique(node).tolist():
                here = rows[node == number]
                bound = bounds[here, number]
                bounds[here, number] = np.inf
                for centroid in self.own[number]:
                    away = squared_distances(vectors[here], self.centroids[centroid])
                    nearer = (away < distance[here]) | ((away == distance[here]) & (centroid < best[here]))
                    best[here[nearer]], distance[here[nearer]] = centroid, away[nearer]
                for child, low, high in self.children[number]:  # here, `away` is from the vantage point
                    root = np.sqrt(away)
                    slack = 1e-12 * (root + high)
                    bounds[here, child] = np.maximum(bound, np.maximum(root - high, low - root) - slack)
        return best, distance


def usable(vector: Column, size: int) -> Column:
    """Whether an array has ``size`` components, none null, infinite or not a number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def on_grid(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """A column of usable vectors as rows of integers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    grid = np.floor(values * scale)
    if len(grid) and np.abs(grid).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST} after scaling")
    return grid.astype(np.int64)


def _first_centroids(rows: DataFrame, id_col: str, k: int, seed: int) -> DataFrame:
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    return rows.select(key.alias("key"), "vector").orderBy(F.asc_nulls_last("key"), "vector").limit(k)


def cluster(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2,
            id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign every usable vector to one of ``k`` centroids.

    The first centroids are the vectors whose ids have the smallest SHA-256 of
    ``seed:id``. Each round assigns all vectors and replaces each centroid that has any by
    their floored mean. Returns two tables: ``id_col``, ``cluster`` and squared ``distance``
    per vector, and ``cluster``, ``centroid``, ``n`` and ``inertia`` per centroid.

    Vectors of another size or with a null, infinite or undefined component are left out;
    a null id is kept and chosen last as a first centroid. Repeated rows count each time.
    With fewer vectors than ``k`` there are fewer centroids, and none for an empty table.
    Other columns are ignored. Only centroids and their sums, ``k`` rows, reach the driver.
    """
    spark = vectors.sparkSession
    rows = (vectors.where(usable(F.col(vector_col), size))
            .select(F.col(id_col), F.col(vector_col).cast("array<double>").alias("vector")))
    first = _first_centroids(rows, id_col, k, seed).select("vector").toArrow()["vector"].combine_chunks()
    centroids = on_grid(first, size, scale)

    def totals(tree) -> DataFrame:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(tree.value.centroids), size + 2), np.int64)
            for batch in batches:
                grid = on_grid(batch.column("vector"), size, scale)
                near, distance = tree.value.nearest(grid)
                order = np.argsort(near, kind="stable")
                which, begins = np.unique(near[order], return_index=True)
                if len(which):
                    both = np.column_stack([np.ones_like(distance), distance, grid])[order]
                    total[which] += np.add.reduceat(both, begins, axis=0)
            met = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(met, pa.int32()), *map(pa.array, total[met].T)], ["cluster", *names])

        names = ["n", "inertia", *(f"x{i}" for i in range(size))]
        parts = rows.select("vector").mapInArrow(sums, "cluster int, " + ", ".join(f"{c} bigint" for c in names))
        return parts.groupBy("cluster").agg(*(F.sum(c).alias(c) for c in names))

    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    if len(centroids):
        for _ in range(rounds):
            for row in totals(tree).collect():
                centroids[row["cluster"]] = [total // row["n"] for total in row[3:]]
            tree = spark.sparkContext.broadcast(VantageTree(centroids.copy()))
        ends = {row["cluster"]: (row["n"], row["inertia"]) for row in totals(tree).select("cluster", "n", "inertia").collect()}
    else:
        rows, ends = rows.limit(0), {}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, distance = tree.value.nearest(on_grid(batch.column("vector"), size, scale))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(near, pa.int32()), pa.array(distance)], [id_col, "cluster", "distance"])

    id_type = rows.schema[id_col].dataType.simpleString()
    assigned = rows.mapInArrow(assign, f"`{id_col}` {id_type}, cluster int, distance bigint")
    summary = spark.createDataFrame(
        [(i, c.tolist(), *ends.get(i, (0, 0))) for i, c in enumerate(centroids)],
        "cluster int, centroid array<bigint>, n bigint, inertia bigint")
    return assigned, summary
