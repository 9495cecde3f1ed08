"""The streaming jobs end equal to their batch forms, across a restart and a redelivered file."""

from __future__ import annotations

import glob
import os
import shutil
import time

from pyspark.sql import functions as F

from credence.operators import incremental as E
from credence.operators import quality as Q
from credence.plans import loading
from credence.streaming import credit_upsert, currency_mix, lead_quality
from tests.conftest import data_root

FOLDER = str(data_root() / "odd")


def _files(df, order, n, out):
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(out)
    return sorted(glob.glob(os.path.join(out, "*.parquet")))


def _deliver(files, landing, start):
    os.makedirs(landing, exist_ok=True)
    base = time.time() - 100_000
    for i, f in enumerate(files):
        target = os.path.join(landing, f"part-{start + i:05d}.parquet")
        shutil.copyfile(f, target)
        os.utime(target, (base + start + i, base + start + i))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_stream_equals_batch_merge(spark, tmp_path):
    updates = spark.read.parquet(os.path.join(FOLDER, "credit_updates.parquet"))
    names = [r.source_file for r in updates.groupBy("source_file").agg(F.min("arrived_at").alias("a")).orderBy("a", "source_file").collect()]
    files = []
    for i, name in enumerate(names):
        out = str(tmp_path / f"src{i}")
        updates.where(F.col("source_file") == name).coalesce(1).write.parquet(out)
        files += sorted(glob.glob(os.path.join(out, "*.parquet")))
    landing, state, ckpt = (str(tmp_path / d) for d in ("landing", "state", "ckpt"))
    credits_path = os.path.join(FOLDER, "credits.parquet")
    # Deliver the later file first: arrival order inside the data still decides.
    _deliver(files[::-1][:1], landing, 0)
    credit_upsert.run_credit_upsert_stream(spark, landing, credits_path, state, ckpt)
    _deliver(files[::-1][1:] + files[:1], landing, 1)
    credit_upsert.run_credit_upsert_stream(spark, landing, credits_path, state, ckpt)
    streamed = credit_upsert.current_credits(spark, state)
    batch = loading.apply_credit_batch(spark, updates, spark.read.parquet(credits_path), str(tmp_path / "batch"))
    _same(streamed, batch.select(*E.CREDIT_COLUMNS))


def test_upsert_stream_writes_changes_and_merges_them_in_time(spark, tmp_path, monkeypatch):
    updates = spark.read.parquet(os.path.join(FOLDER, "credit_updates.parquet")).distinct()
    files = _files(updates, ["line_no", "source_file"], 6, str(tmp_path / "staged"))
    credits_path = os.path.join(FOLDER, "credits.parquet")
    batch = loading.apply_credit_batch(spark, updates, spark.read.parquet(credits_path), str(tmp_path / "batch")).select(*E.CREDIT_COLUMNS)
    monkeypatch.setattr(credit_upsert, "MERGE_SHARE", 0.0)
    for most, snapshots in ((50, 1), (2, 3)):
        monkeypatch.setattr(credit_upsert, "MAX_FOLDERS", most)
        landing, state, ckpt = (str(tmp_path / f"{d}{most}") for d in ("landing", "state", "ckpt"))
        _deliver(files, landing, 0)
        credit_upsert.run_credit_upsert_stream(spark, landing, credits_path, state, ckpt)
        assert len(glob.glob(os.path.join(state, "credits", "snapshot-*"))) == snapshots
        _same(credit_upsert.current_credits(spark, state), batch)


def test_currency_mix_stream_equals_batch_counts(spark, tmp_path):
    credits = spark.read.parquet(os.path.join(FOLDER, "credits.parquet"))
    files = _files(credits, ["credit_id"], 3, str(tmp_path / "staged"))
    landing, result, ckpt = (str(tmp_path / d) for d in ("landing", "result", "ckpt"))
    _deliver(files[:1], landing, 0)
    currency_mix.run_currency_mix_stream(spark, landing, result, ckpt)
    _deliver(files[1:], landing, 1)
    currency_mix.run_currency_mix_stream(spark, landing, result, ckpt)
    _same(currency_mix.current_counts(spark, result), currency_mix.windowed_counts(credits))


def test_currency_mix_with_lateness_writes_only_closed_windows(spark, tmp_path):
    credits = spark.read.parquet(os.path.join(FOLDER, "credits.parquet"))
    files = _files(credits, ["issue_date"], 2, str(tmp_path / "staged"))
    landing, result, ckpt = (str(tmp_path / d) for d in ("landing", "result", "ckpt"))
    _deliver(files, landing, 0)
    currency_mix.run_currency_mix_stream(spark, landing, result, ckpt, lateness="1 day")
    closed = currency_mix.current_counts(spark, result, lateness="1 day")
    batch = currency_mix.windowed_counts(credits)
    # Every closed window is final and equals the batch count; only the newest windows stay open.
    assert closed.count() > 0 and closed.exceptAll(batch).count() == 0


def test_lead_quality_stream_equals_batch_rules(spark, tmp_path):
    leads = spark.read.parquet(os.path.join(FOLDER, "leads.parquet"))
    sellers = spark.read.parquet(os.path.join(FOLDER, "sellers.parquet"))
    files = _files(leads, ["lead_id"], 3, str(tmp_path / "staged"))
    landing, issues, ckpt = (str(tmp_path / d) for d in ("landing", "issues", "ckpt"))
    _deliver(files[:2], landing, 0)
    lead_quality.run_lead_quality_stream(spark, landing, sellers, issues, ckpt)
    _deliver(files[2:], landing, 2)
    lead_quality.run_lead_quality_stream(spark, landing, sellers, issues, ckpt)
    lead_quality.run_lead_quality_stream(spark, landing, sellers, issues, ckpt)
    batch = Q.public(Q.orphan_leads(leads, sellers)).unionByName(Q.public(Q.lead_before_signup(leads, sellers)))
    _same(lead_quality.current_issues(spark, issues), batch)


def test_upsert_stream_reads_csv_landing_files(spark, tmp_path):
    updates = spark.read.parquet(os.path.join(FOLDER, "credit_updates.parquet"))
    names = [r.source_file for r in updates.groupBy("source_file").agg(F.min("arrived_at").alias("a")).orderBy("a", "source_file").collect()]
    files = []
    for i, name in enumerate(names):
        out = str(tmp_path / f"csv{i}")
        updates.where(F.col("source_file") == name).coalesce(1).write.option("header", True).option("escape", '"').csv(out)
        files += sorted(glob.glob(os.path.join(out, "*.csv")))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    base = time.time() - 100_000
    for i, f in enumerate(files):
        target = os.path.join(landing, f"part-{i:05d}.csv")
        shutil.copyfile(f, target)
        os.utime(target, (base + i, base + i))
    credits_path = os.path.join(FOLDER, "credits.parquet")
    credit_upsert.run_credit_upsert_stream(spark, landing, credits_path, str(tmp_path / "state"), str(tmp_path / "ckpt"), fmt="csv")
    streamed = credit_upsert.current_credits(spark, str(tmp_path / "state"))
    batch = loading.apply_credit_batch(spark, updates, spark.read.parquet(credits_path), str(tmp_path / "batch"))
    _same(streamed, batch.select(*E.CREDIT_COLUMNS))


def test_window_days_do_not_depend_on_the_session_zone(spark):
    import datetime as dt

    credits = spark.createDataFrame([(1, dt.date(2024, 3, 10), "usd"), (2, None, None)], "credit_id bigint, issue_date date, currency string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        rows = currency_mix.windowed_counts(credits).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    starts = sorted(r.window_start for r in rows)
    assert starts == [dt.date(2024, 3, 4) + dt.timedelta(days=i) for i in range(7)]
    assert all(r.window_end - r.window_start == dt.timedelta(days=7) and r.currency == "USD" for r in rows)
