"""Physical-plan properties: built-in expressions only, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from credence.plans import portfolio
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(portfolio.approval_rate_by_market(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<seller_id:bigint,status:string>" in plan
    assert "ReadSchema: struct<seller_id:bigint,market:string>" in plan


def test_broadcast_only_after_a_size_check(spark):
    from credence.functions.joins import broadcast_if_bounded

    small = spark.range(5)
    large = spark.range(50)
    hinted = broadcast_if_bounded(small, 10)._jdf.queryExecution().analyzed().toString()
    plain = broadcast_if_bounded(large, 10)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()
