"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

A batch's distinct parts form a trie: parts that begin with the same components share a path. Each
node holds the distances of its path to all entries, its parent's plus one component's, so a
common beginning is worked out once. The trie is walked depth first; at a leaf the nearest entry is
known, and the part counts for it as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.tables import stored
from portolan.llm.vectors import in_steps, is_finite, matrix, total_rows

#: Leaves of a subtree whose distances are held at once.
LEAVES = 1 << 14


def _walk(parts: np.ndarray, entries: np.ndarray, depth: int, above: np.ndarray, out: np.ndarray
          ) -> None:
    """Fills ``out`` (nearest entry, distance) for the sorted distinct ``parts`` below a node.

    ``above`` has the node's distances. A subtree with many leaves is walked child by child, a
    smaller one level by level.
    """
    if len(parts) > LEAVES:
        ends = [*np.flatnonzero(np.diff(parts[:, depth])) + 1, len(parts)]
        for first, end in zip([0, *ends], ends):
            apart = parts[first, depth] - entries[:, depth]
            _walk(parts[first:end], entries, depth + 1, above + apart * apart, out[first:end])
        return
    node, near = np.zeros(len(parts), np.int64), above[None, :]
    for level in range(depth, parts.shape[1]):
        new = np.ones(len(parts), bool)
        new[1:] = (np.diff(node) != 0) | (np.diff(parts[:, level]) != 0)
        first = np.flatnonzero(new)
        apart = parts[first, level][:, None] - entries[:, level]
        near = near[node[first]] + apart * apart
        node = np.cumsum(new) - 1
    out[:, 0] = near.argmin(1)
    out[:, 1] = near[np.arange(len(near)), out[:, 0]]


def nearest_entries(parts: np.ndarray, entries: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of ``parts``, how often each occurs, its (nearest entry, squared
    distance), the lower entry on a tie, and the distinct row that each part equals."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (np.diff(ordered, axis=0) != 0).any(1)
    same = np.empty(len(parts), np.int64)
    same[order] = np.cumsum(new) - 1
    distinct = ordered[new]
    found = np.empty((len(distinct), 2), np.int64)
    _walk(distinct, entries, 0, np.zeros(len(entries), np.int64), found)
    return distinct, np.bincount(same, minlength=len(distinct)), found, same


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: floors of the means of each entry's parts; unused ones stay."""
    parts, size, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(parts * size, np.int64), np.zeros((parts * size, width), np.int64)
        for batch in batches:
            vectors = matrix(batch.column("vector"), parts * width)
            for p in range(parts if len(vectors) else 0):
                distinct, times, found, _ = nearest_entries(
                    vectors[:, p * width:(p + 1) * width], books[p])
                np.add.at(n, p * size + found[:, 0], times)
                np.add.at(total, p * size + found[:, 0], distinct * times[:, None])
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"key": used, "n": n[used],
                                          "sums": total[used].tolist()})

    out = books.copy()
    for key, (n, total) in total_rows(rows.select("vector").mapInArrow(
            add_up, "key long, n long, sums array<long>"), width).items():
        out[divmod(key, size)] = total // n
    return out


def encode(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
           label: str = "label", parts: int = 16, entries: int = 64, rounds: int = 2
           ) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` and ``error`` of each vector, and the codebooks (part,
    entry, component).

    Components are whole steps of 1/256. A code has two hexadecimal digits for each part;
    ``error`` is the squared distance between the vector and what its code stands for. The
    codebooks start as the parts of the vectors with the smallest ids and are refined
    ``rounds`` times over all vectors. Vectors that are null or hold null or non-finite components
    are left out. Those that differ in length from most, or cannot be cut into equal parts, keep
    their row with a null code and error. Repeated rows each get their own; an empty table gives
    no rows and empty codebooks.
    """
    if entries > 256:
        raise ValueError("two hexadecimal digits number at most 256 entries")
    kinds = [vectors.schema[c].dataType.simpleString() for c in (vec_id, label)]
    rows = stored(vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                                 F.col(vector).alias("vector")).where(is_finite(F.col("vector")))
                  .withColumn("vector", in_steps(F.col("vector"))), "vectors")
    length = F.size("vector")
    usual = (rows.where((length > 0) & (length % parts == 0)).groupBy(length.alias("length"))
             .count().orderBy(F.desc("count"), "length").first())
    width = usual.length // parts if usual else 1
    even = rows.where(length == parts * width)
    first = even.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries)
    books = (np.array([r.vector for r in first.collect()], np.int64)
             .reshape(-1, parts, width).transpose(1, 0, 2))
    for _ in range(rounds if usual else 0):
        books = _refined(even, books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), parts * width)
            numbers, error = np.zeros((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
            for p in range(parts if len(vectors) else 0):
                _, _, found, same = nearest_entries(vectors[:, p * width:(p + 1) * width], books[p])
                numbers[:, p] = found[same, 0]
                error += found[same, 1]
            codes = numbers.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([codes[i:i + 2 * parts] for i in range(0, len(codes), 2 * parts)],
                          pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    coded = even.mapInArrow(assign, f"vec_id {kinds[0]}, label {kinds[1]}, code string, error long")
    others = rows.where(length != parts * width).select(
        "vec_id", "label", F.lit(None).cast("string").alias("code"),
        F.lit(None).cast("long").alias("error"))
    return stored(coded.union(others), "codes"), books
