"""Hard negatives against a full sort of all scores."""

import math

import numpy as np
import pytest

from credence.llm.hard_negatives import hard_negatives, scores


def expected(rows, anchors, scale=256):
    found = []
    part = [(i, [math.floor(scale * x) for x in v], k) for i, v, k in rows if i is not None and k is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, a, label in part:
        if anchor % anchors:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, k) for i, v, k in part if i != anchor)
        for s, i, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s]
            found += [(anchor, i, n, j, -s, -t) for n, (t, j, _) in enumerate(fits[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_equals_a_full_sort(spark, spread):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((3, 20)) * spread
    rows = [(i, (centres[rng.integers(3)] + rng.standard_normal(20) * spread / 2).tolist(), int(rng.integers(3))) for i in range(400)]
    rows += [(400 + i, rows[50][1], i % 2) for i in range(60)]
    rows += [(1000, None, 1), (1010, [None] * 20, 1), (1020, [math.nan] * 20, 1), (1030, [math.inf] * 20, 1), (1040, rows[3][1], None), (None, rows[4][1], 1), (1050, [], 1), (1060, rows[5][1][:7], 2)]
    vectors = spark.createDataFrame([(*r, "a", 1) for r in rows], "vec_id long, embedding array<double>, label int, row string, score int")
    found = hard_negatives(vectors, "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def test_empty_table_and_no_anchor(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives(vectors, "false").count() == 0
    assert hard_negatives(vectors.limit(0), "true").count() == 0


@pytest.mark.parametrize("largest", [0, 1, 127, 128, 60_000, 16_000_000])
def test_table_lookups_give_inner_products(largest):
    rng = np.random.default_rng(largest)
    anchors, rows = rng.integers(-largest, largest + 1, (70, 24)), rng.integers(-largest, largest + 1, (9, 16))
    assert (np.array(list(scores(anchors, rows))) == anchors[:, :16] @ rows.T).all()
