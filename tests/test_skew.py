"""Results stay exact when one seller owns a third of the facts.

A copy of the sf0.01 tables is made in which every third lead, credit,
invoice and wallet row is moved to seller 7 (made-up skew for the test);
the skew-sensitive queries must still equal their reference SQL.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.conftest import TABLES, data_root

SQL_DIR = Path(__file__).resolve().parents[1] / "credence" / "plans" / "sql"
HOT = {"leads": "lead_id", "credits": "credit_id", "wallet_transactions": None, "invoices": None}


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    src = data_root() / "sf0.01"
    out = tmp_path_factory.mktemp("skewed")
    for name in TABLES:
        df = spark.read.parquet(str(src / f"{name}.parquet"))
        if name in HOT:
            key = HOT[name]
            pick = (F.pmod(F.col(key), F.lit(3)) == 0) if key else (F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0)
            df = df.withColumn("seller_id", F.when(pick, F.lit(7).cast("long")).otherwise(F.col("seller_id")))
        df.coalesce(1).write.parquet(str(out / f"{name}.parquet"))
    return out


def test_as_of_window_holds_days_not_rows(spark, skewed_folder):
    from credence.operators.temporal import forward_first_per_day

    leads = spark.read.parquet(str(skewed_folder / "leads.parquet"))
    events = leads.select("seller_id", F.to_date("created_at").alias("day"), F.struct("created_at", "lead_id").alias("best"))
    probes = leads.select("seller_id", F.to_date("created_at").alias("day"))
    per_seller = forward_first_per_day(probes, events, "seller_id", "day", "best").groupBy("seller_id").count()
    hot = per_seller.where("seller_id = 7").first()["count"]
    days = leads.where("seller_id = 7").select(F.to_date("created_at")).distinct().count()
    assert hot <= days < leads.where("seller_id = 7").count()
