"""Distributed order statistics and row numbering against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from credence.operators.ordering import exact_percentiles


@pytest.mark.parametrize("seed, n, distinct", [(1, 1, 1), (2, 2, 2), (3, 1000, 30), (4, 5000, 5000), (5, 37, 3)])
def test_exact_percentiles_match_linear_interpolation(spark, seed, n, distinct):
    rng = random.Random(seed)
    values = [float(rng.randint(0, distinct - 1)) * 1.5 for _ in range(n)]
    rows = [(v,) for v in values] + [(None,)] * 3
    df = spark.createDataFrame(rows, "x double").repartition(7)
    ps = [0.0, 0.01, 0.25, 0.5, 0.95, 0.99, 1.0]
    want = np.percentile(np.array(values), [p * 100 for p in ps], method="linear")
    got = exact_percentiles(df, "x", ps).first()
    for i, w in enumerate(want):
        assert got[f"p{i}"] == pytest.approx(w, rel=1e-12, abs=1e-12)


def test_percentiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_percentiles(df, "x", [0.5]).first()["p0"] is None


def test_percentiles_of_values_far_apart_and_of_heavy_ties(spark):
    values = [-1e299, -5.0, *[1e-300 * i for i in range(50)], *[7.0] * 500, 7.000000000000001, 1e9, 1e299]
    odd = [float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(v,) for v in values + odd], "x double").repartition(3)
    places = list(range(0, len(values), 7)) + [len(values) - 3]
    got = exact_percentiles(df, "x", [i / (len(values) - 1) for i in places]).first()
    assert list(got) == pytest.approx([sorted(values)[i] for i in places], rel=1e-9)


def test_percentiles_of_exact_money(spark):
    df = spark.range(20_001).selectExpr("cast(id * id as decimal(18,2)) / 100 as x")
    assert list(exact_percentiles(df, "x", [0.01, 0.5, 0.99]).first()) == [400.0, 1_000_000.0, 3_920_400.0]
