"""Near-duplicate vectors against the cosine of all pairs."""

import numpy as np
import pytest

from credence.llm.near_vectors import CapCode, near_duplicate_vectors
from tests.llm.test_near_duplicates import components


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = []
    for size in (1, 1, 2, 5, 40, 300):
        for _ in range(max(1, 60 // size)):
            centre = rng.standard_normal(64)
            vectors += [(centre + rng.standard_normal(64) * rng.uniform(0, 0.25)).tolist() for _ in range(size)]
    vectors += [vectors[0], [10.0 * x for x in vectors[1]], [-x for x in vectors[2]], [1e-200 * x for x in vectors[3]]]
    unit = np.array([v / np.linalg.norm(v / np.abs(v).max()) / np.abs(v).max() for v in map(np.array, vectors)])
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    expected = components(range(len(vectors)), zip(*np.nonzero(close)))

    odd = [None, [], [0.0] * 64, [float("nan"), *vectors[0][1:]], [float("inf")] * 64, [None, *vectors[0][1:]], vectors[0][:32]]
    rows = [(i, v, 0) for i, v in enumerate([*vectors, *odd])]
    found = {r.id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")).collect()}
    assert len(found) == len(rows)
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (close[i].sum(), expected[i], expected[i] == i), i
    for i in range(len(vectors), len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted(near_duplicate_vectors(rows).collect(), key=str) == sorted([(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, True)], key=str)
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


@pytest.mark.parametrize("n_vectors", [500, 100_000, 10_000_000])
def test_close_pairs_share_a_filter_at_any_table_size(n_vectors):
    rng = np.random.default_rng(11)
    one, other = rng.standard_normal((2, 4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.95 * one + np.sqrt(1 - 0.95**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    code = CapCode.sized(n_vectors, 0.95, 64)
    parts = [slice(i, i + 500) for i in range(0, 4000, 500)]
    missed = sum((~(code.filters(one[p])[:, :, None] == code.filters(other[p])[:, None, :]).any(axis=(1, 2))).sum() for p in parts)
    assert missed <= 3
