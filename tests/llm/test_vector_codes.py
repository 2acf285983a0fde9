"""Vector codes against a plain comparison with every codebook entry."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm import vector_codes
from tillroll.llm.tables import saved

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("spread", [3, 40, 2000, 1 << 25])
def test_cells_keep_the_nearest_entry(spread):
    """Also of entries at equal distances, of which there are many when the numbers are small."""
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (200, 8))
    parts = np.concatenate([rng.integers(-spread, spread, (3000, 8)), entries, entries[:50]])
    search = vector_codes.NearestEntries(entries)
    for _ in range(2):  # the second time from remembered cells
        entry, distance = search.find(parts)
        want = nearest(parts, entries)
        assert (entry == want[0]).all() and (distance == want[1]).all()


def test_codebooks_and_codes_equal_brute_force(spark):
    """Made-up vectors with nulls, odd components, copies and one very common vector."""
    rng = np.random.default_rng(2)
    good = [rng.normal(0, 0.3, 8).tolist() for _ in range(900)] + [[0.1] * 8] * 400 + [[-0.0005] * 8]
    bad = [None, [None] * 8, [0.5] * 7 + [None], [float("nan")] * 8, [0.1] * 7 + [float("-inf")]]
    rows = [(i * 7 % 2003, v, [None, 1, 2][i % 3], "clash") for i, v in enumerate(good + bad)]
    vectors = saved(vector_codes.whole_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)))

    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.floor(1024 * np.array([r[1] for r in kept], np.float32).astype(float)).astype(np.int64).reshape(len(kept), 4, 2)
    books = x[:256].transpose(1, 0, 2).copy()
    for _ in range(4):
        for p in range(4):
            entry, _ = nearest(x[:, p], books[p])
            for e in set(entry):
                books[p, e] = x[entry == e, p].sum(axis=0) // (entry == e).sum()
    found = vector_codes.learned_codebooks(vectors)
    assert (found == books).all()
    final = [nearest(x[:, p], books[p]) for p in range(4)]
    want = {(r[0], r[2], "".join(f"{e[i]:02x}" for e, _ in final), int(sum(d[i] for _, d in final))) for i, r in enumerate(kept)}
    assert {tuple(r) for r in vector_codes.compressed(vectors, found).collect()} == want


def test_few_or_no_vectors(spark):
    rows = [(2, [1.0, 2.0, 3.0, 4.0], None, None), (1, [0.0] * 4, 5, None)]
    for n in (0, 2):
        vectors = saved(vector_codes.whole_vectors(spark.createDataFrame(rows[:n], SCHEMA)))
        books = vector_codes.learned_codebooks(vectors)
        found = {r.vec_id: (r.code, r.error) for r in vector_codes.compressed(vectors, books).collect()}
        assert found == ({2: ("01010101", 0), 1: ("00000000", 0)} if n else {})


def test_label_errors(spark, sf001):
    found = vector_codes.vector_codes(spark, sf001).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    for r in found[:20]:
        assert r.label_error == sum(o.error for o in found if labels[o.vec_id] == labels[r.vec_id])
