"""Clusters and codes of vectors against plain searches over all centroids and entries."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest

from portolan.llm import clustering, queries, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, vector string"
INF, NAN = float("inf"), float("nan")


def odd_vectors(width: int = 64) -> list[tuple]:
    """Spread-out, repeated, tied and unusable vectors, with a column named like internal ones."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 1 + i % 3, width)], i % 4 or None, "x")
            for i in range(150)]
    rows += [(200 + i, rows[0][1], 1, None) for i in range(40)]
    rows += [(300, [0.0] * width, 2, "x"), (301, [0.5] * width, 2, "x"), (302, None, 2, "x"),
             (303, [NAN] + [0.0] * (width - 1), 2, "x"), (304, [INF] * width, 2, "x"),
             (305, [None] + [0.0] * (width - 1), 2, "x"), (306, [1.0] * (width - 1), 2, "x"),
             (307, [], 2, "x"), (308, [300.0] * width, 3, "x")]
    return rows


def usable(rows, width: int = 64) -> dict[int, list[int]]:
    return {i: [floor(256 * x) for x in v] for i, v, *_ in rows
            if v is not None and len(v) == width and all(x is not None and isfinite(x) for x in v)}


def nearest(vector, others) -> tuple[int, int]:
    distance, number = min((sum((a - b) ** 2 for a, b in zip(vector, other)), k)
                           for k, other in enumerate(others))
    return number, distance


def moved(vectors, found, others) -> list:
    """The others at the floors of their vectors' means."""
    groups = [[v for v, (k, _) in zip(vectors, found) if k == n] for n in range(len(others))]
    return [[sum(column) // len(group) for column in zip(*group)] if group else other
            for group, other in zip(groups, others)]


def write(spark, folder, rows, schema=SCHEMA) -> str:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_clusters_equal_a_search_over_all_centroids(spark, scratch):
    rows = odd_vectors()
    vectors = usable(rows)
    centroids = [vectors[i] for i in sorted(
        vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:40]]
    for _ in range(5):
        centroids = moved(vectors.values(), [nearest(v, centroids) for v in vectors.values()],
                          centroids)
    found = {i: nearest(v, centroids) for i, v in vectors.items()}
    sums = Counter()
    for k, distance in found.values():
        sums[k] += distance
    expected = {(i, k, d, sums[k], sum(sums.values()),
                 sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                for i, (k, d) in found.items()}
    out = queries.embedding_clusters(spark, write(spark, scratch, rows))
    assert out.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"),
                          ("cluster_inertia", "bigint"), ("inertia", "bigint"),
                          ("centroid_sha256", "string")]
    got = [tuple(r) for r in out.collect()]
    assert set(got) == expected and len(got) == len(expected)


@pytest.mark.parametrize("leading", [1, 8])
def test_ruled_out_centroids_are_never_the_nearest(leading):
    rng = np.random.default_rng(leading)
    vectors = rng.integers(-3, 4, (500, 8))
    centroids = rng.integers(-3, 4, (30, 8))
    rotation = clustering.Rotation(vectors.mean(0), np.linalg.qr(rng.normal(size=(8, 8)))[0], leading)
    number, distance = clustering.nearest(vectors, *rotation.sketch(vectors), centroids, rotation)
    assert list(zip(number.tolist(), distance.tolist())) == [
        nearest(v, centroids.tolist()) for v in vectors.tolist()]


def test_codes_equal_a_search_over_all_entries(spark, scratch):
    rows = odd_vectors()
    vectors, labels = usable(rows), {i: label for i, _, label, _ in rows}
    cut = {i: [v[p:p + 4] for p in range(0, 64, 4)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:64]] for p in range(16)]
    for _ in range(2):
        books = [moved([c[p] for c in cut.values()], [nearest(c[p], book) for c in cut.values()],
                       book) for p, book in enumerate(books)]
    found = {i: [nearest(part, book) for part, book in zip(c, books)] for i, c in cut.items()}
    errors = {i: sum(d for _, d in parts) for i, parts in found.items()}
    by_label = Counter()
    for i, error in errors.items():
        by_label[labels[i]] += error
    name = sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    expected = {(i, "".join(f"{k:02x}" for k, _ in parts), errors[i], by_label[labels[i]], name)
                for i, parts in found.items()}
    # Vectors of another length have no code.
    expected |= {(306, None, None, by_label[2], name), (307, None, None, by_label[2], name)}
    out = queries.embedding_codes(spark, write(spark, scratch, rows))
    assert out.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"),
                          ("label_error", "bigint"), ("codebooks_sha256", "string")]
    got = [tuple(r) for r in out.collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_large_tries_are_walked_in_parts(monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES", 7)
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(0, 5, (600, 4)), rng.integers(0, 5, (20, 4))
    distinct, times, found, same = vector_codes.nearest_entries(parts, entries)
    assert (distinct[same] == parts).all() and times.sum() == 600
    assert [tuple(f) for f in found[same].tolist()] == [
        nearest(p, entries.tolist()) for p in parts.tolist()]


def test_few_and_no_vectors(spark, scratch):
    for name, rows in (("few", odd_vectors()[:3]), ("none", [])):
        root = write(spark, f"{scratch}/{name}", rows)
        assert queries.embedding_clusters(spark, root).count() == len(rows)
        codes = queries.embedding_codes(spark, root).collect()
        assert len(codes) == len(rows) and all(r.error == 0 for r in codes)


def test_huge_components_count_as_the_largest(spark):
    rows = spark.createDataFrame([(i, [x * 1e300] * 64, 0, "") for i, x in enumerate((1., -1.))], SCHEMA)
    assert clustering.cluster(rows, clusters=1)[0].count() == 2
    assert {r.error for r in vector_codes.encode(rows, entries=1)[0].collect()} == {1 << 60}
