"""k-means clusters of vectors in whole numbers, with most distances ruled out beforehand.

Vectors are rotated to their principal axes. A few leading coordinates hold most of the distance
between two vectors, and of what is left each keeps only the length. The distance of the leading
coordinates plus the squared difference of those lengths is never more than the whole distance. So
a vector is compared in full with the centroid that this bound favours, then only with those
whose bound lies below the distance found. Full distances are sums of integers, which makes
clusters, ties and centroids exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import stored
from portolan.llm.vectors import in_steps, is_finite, matrix, total_rows

#: Vectors whose distances are held at once.
AT_ONCE = 4096


@dataclass
class Rotation:
    """Turns vectors to their principal axes, the widest ones first."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    @classmethod
    def fit(cls, vectors: DataFrame, width: int, leading: int) -> Rotation:
        """Principal axes of all ``vectors`` (column ``vector``), from sums made in each task."""
        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width + 1, width))
            n = 0
            for batch in batches:
                rows = matrix(batch.column("vector"), width, np.float64)
                total[:width] += rows.T @ rows
                total[width] += rows.sum(0)
                n += len(rows)
            yield pa.RecordBatch.from_pydict({"key": range(width + 1), "n": [n] * (width + 1),
                                              "sums": total.tolist()})

        sums = total_rows(vectors.select("vector").mapInArrow(
            products, "key long, n long, sums array<double>"), width)
        n, total = sums.get(width, (0, np.zeros(width)))
        if not n:
            return cls(total, np.eye(width), leading)
        mean = total / n
        spread = np.array([sums[i][1] for i in range(width)]) / n - np.outer(mean, mean)
        return cls(mean, np.linalg.eigh(spread)[1][:, ::-1], leading)

    def sketch(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of some vectors, and the length of the rest of each."""
        turned = (vectors - self.mean) @ self.axes
        return turned[:, :self.leading], np.linalg.norm(turned[:, self.leading:], axis=1)


def nearest(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smallest on a tie, and squared distance."""
    own_lead, own_rest = rotation.sketch(centroids)
    size, own_size = (lead ** 2).sum(1) + rest ** 2, (own_lead ** 2).sum(1) + own_rest ** 2
    bound = ((lead ** 2).sum(1)[:, None] + (own_lead ** 2).sum(1) - 2 * lead @ own_lead.T
             + (rest[:, None] - own_rest) ** 2)
    # The bound is a rounded number: let it be off by far more than rounding can make it.
    bound -= 1e-9 * (size[:, None] + own_size) + 1e-6
    likely = vectors - centroids[bound.argmin(1)]
    found = np.einsum("ij,ij->i", likely, likely)
    number = np.full(len(vectors), len(centroids))
    for k, centroid in enumerate(centroids):
        row = np.flatnonzero(bound[:, k] <= found)
        apart = vectors[row] - centroid
        distance = np.einsum("ij,ij->i", apart, apart)
        closer = (distance < found[row]) | (distance == found[row]) & (k < number[row])
        found[row[closer]], number[row[closer]] = distance[closer], k
    return number, found


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, rotation: Rotation
              ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for whole in batches:
        for start in range(0, whole.num_rows, AT_ONCE):
            batch = whole.slice(start, AT_ONCE)
            vectors = matrix(batch.column("vector"), centroids.shape[1])
            lead = matrix(batch.column("lead"), rotation.leading, np.float64)
            yield batch, vectors, *nearest(
                vectors, lead, batch.column("rest").to_numpy(zero_copy_only=False), centroids,
                rotation)


def _moved(rows: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """The centroids after one round: floors of their vectors' means; empty ones stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, vectors, number, _ in _assigned(batches, centroids, rotation):
            n += np.bincount(number, minlength=len(n))
            np.add.at(total, number, vectors)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"key": used, "n": n[used],
                                          "sums": total[used].tolist()})

    sums = total_rows(rows.select("vector", "lead", "rest").mapInArrow(
        add_up, "key long, n long, sums array<long>"), centroids.shape[1])
    out = centroids.copy()
    for number, (n, total) in sums.items():
        out[number] = total // n
    return out


def cluster(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
            width: int = 64, clusters: int = 40, rounds: int = 5, leading: int = 16,
            seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and the final centroids.

    Components are whole steps of 1/256, and so are distances. The first centroids are the
    vectors whose ``seed:vec_id`` has the smallest SHA-256; each round assigns all vectors and
    moves each centroid to the floor of its vectors' mean. Vectors that are null, have other than
    ``width`` components, or hold null or non-finite ones are left out. Fewer vectors than
    ``clusters`` give fewer centroids, none gives an empty result; repeated rows each get their
    own. ``leading`` only changes the speed.
    """
    kind = vectors.schema[vec_id].dataType.simpleString()
    whole = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector")).where(
        (F.size("vector") == width) & is_finite(F.col("vector"))).select(
        "vec_id", in_steps(F.col("vector")).alias("vector"))
    rotation = Rotation.fit(whole, width, leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation.sketch(matrix(batch.column("vector"), width))
            lead = pa.ListArray.from_arrays(
                np.arange(len(lead) + 1, dtype=np.int32) * leading, lead.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lead, pa.array(rest)],
                                             ["vec_id", "vector", "lead", "rest"])

    rows = stored(whole.mapInArrow(
        rotate, f"vec_id {kind}, vector array<int>, lead array<double>, rest double"), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector")
    centroids = np.array([r.vector for r in first.collect()], np.int64).reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, rotation)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, number, distance in _assigned(batches, centroids, rotation):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    out = rows.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")
    return stored(out, "clusters"), centroids
