"""Landing-batch parsing, quarantine, classification, merge laws and the full load."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from credence.operators import incremental as E
from credence.plans import loading, table_loads
from credence.sources.conform import conform
from credence.sources.csv_files import read_csv_source
from credence.sources.schemas import CREDIT_UPDATES_DDL, TABLE_SCHEMAS
from tests.conftest import data_root

T0 = dt.datetime(2025, 12, 1, 6, 0)
T1 = dt.datetime(2025, 12, 16, 7, 0)


def _batch(spark, rows):
    return spark.createDataFrame(rows, CREDIT_UPDATES_DDL)


def _credits(spark, rows):
    return spark.createDataFrame(
        rows, "credit_id bigint, seller_id bigint, amount decimal(18,2), issue_date date, due_date date, status string, currency string"
    )


def test_quarantine_reasons(spark):
    # Landing lines made up for the test, including deliberately malformed values.
    b = _batch(spark, [
        ("1", "2", "1,250.00", "2024-01-01", "2024-02-01", "new", None, "f1.csv", 1, T0),
        (" ", "2", "10", "2024-13-01", "2024-02-30", "new", None, "f1.csv", 2, T0),
        ("x7", "", None, "2024-01-01", None, "new", None, "f1.csv", 3, T0),
        ("x7", "", None, "2024-01-01", None, "new", None, "f1.csv", 3, T0),
        ("4", "5", "-12.5", "2024-02-29", "", "new", "usd", "f1.csv", 4, T0),
        ("5", "5", "12.345", "2024-02-29", "", "new", "usd", "f1.csv", 5, T0),
    ])
    got = {r.line_no: r.reasons for r in E.quarantine_credit_updates(b).collect()}
    assert got == {
        1: ["bad_amount"],
        2: ["bad_due_date", "bad_issue_date", "missing_credit_id"],
        3: ["bad_credit_id", "missing_amount", "missing_seller_id"],
        5: ["bad_amount"],
    }


def test_classify_insert_update_skip_and_merge_laws(spark, tmp_path):
    stored = _credits(spark, [
        (1, 10, Decimal("340.50"), dt.date(2024, 1, 1), dt.date(2024, 2, 1), " Paid", "usd"),
        (2, 10, Decimal("100.00"), dt.date(2024, 1, 1), dt.date(2024, 2, 1), "approved", None),
        (3, 10, Decimal("100.00"), dt.date(2024, 1, 1), dt.date(2024, 2, 1), "approved", "EUR"),
    ])
    batch = _batch(spark, [
        ("1", "10", "340.5", "2024-01-01", "2024-02-01", "paid", "USD", "f1.csv", 1, T0),      # same after normalising
        ("2", "10", "100.00", "2024-01-01", "", "approved", None, "f1.csv", 2, T0),           # due date set to NULL
        ("9", "11", "50", "2024-03-01", "2024-04-01", "new", "SAR", "f1.csv", 3, T0),         # new key
        ("3", "10", "100.00", "2024-01-01", "2024-02-01", "approved", "EUR", "f1.csv", 4, T0),
        ("3", "10", "999.00", "2024-01-01", "2024-02-01", "approved", "EUR", "f2.csv", 1, T1),  # later file wins
        ("3", "10", "5.00", "2024-01-01", "2024-02-01", "approved", "EUR", "f0.csv", 9, T0),   # older file loses
    ])
    changes = E.classify_credit_changes(E.winning_credit_rows(batch), stored)
    assert {r.credit_id: r.change_type for r in changes.collect()} == {1: "skip", 2: "update", 3: "update", 9: "insert"}
    merged = loading.apply_credit_batch(spark, batch, stored, str(tmp_path / "run1"))
    rows = {r.credit_id: r for r in merged.collect()}
    assert len(rows) == 4 and rows[2].due_date is None and rows[3].amount == Decimal("999.00")
    again = E.classify_credit_changes(E.winning_credit_rows(batch), merged)
    assert {r.change_type for r in again.collect()} == {"skip"}
    twice = loading.apply_credit_batch(spark, batch, merged, str(tmp_path / "run2"))
    assert twice.exceptAll(merged).count() == 0 and merged.exceptAll(twice).count() == 0
    summary = E.credit_load_summary(batch, changes).first()
    assert (summary.records, summary.quarantined, summary.inserted, summary.updated, summary.skipped) == (6, 0, 1, 2, 1)


def test_conform_rejects_missing_required_and_resolves_aliases(spark, tmp_path):
    # A made-up export whose headers drift: padded, capitalised and renamed.
    path = tmp_path / "wallet.csv"
    path.write_text(' Transaction_ID ,seller_id,VALUE,created_at,extra\nwt_1,5,"12.50",2025-01-02 03:04:05,x\nwt_2,6,n/a,,y\n')
    df = conform(read_csv_source(spark, str(path)), TABLE_SCHEMAS["wallet_transactions"])
    rows = sorted(df.collect())
    assert df.columns == TABLE_SCHEMAS["wallet_transactions"].columns
    assert rows[0].amount == Decimal("12.50") and rows[1].amount is None
    assert rows[0].created_at == dt.datetime(2025, 1, 2, 3, 4, 5)
    with pytest.raises(ValueError, match="seller_id"):
        conform(spark.createDataFrame([("a",)], "transaction_id string"), TABLE_SCHEMAS["wallet_transactions"])


def test_full_load_rerun_inserts_nothing(spark, tmp_path):
    folder = str(data_root() / "odd")
    target = str(tmp_path / "store")
    first = {r.table_name: r for r in table_loads.load_tables(spark, folder, target).collect()}
    second = {r.table_name: r for r in table_loads.load_tables(spark, folder, target).collect()}
    for name, r in second.items():
        assert r.inserted == 0 and r.updated == 0
        assert r.skipped == first[name].inserted
        assert first[name].inserted <= first[name].records - first[name].quarantined - first[name].rejected
    assert first["sellers"].unknown_sellers is None and first["credits"].unknown_sellers is not None


def test_unknown_seller_keys_sample_is_sorted_and_short(spark):
    tables = {
        "sellers": spark.createDataFrame([(1,)], "seller_id bigint"),
        "credits": spark.createDataFrame([(9,), (3,), (8,), (4,), (7,), (6,), (5,), (None,), (3,), (1,)], "seller_id bigint"),
        "leads": spark.createDataFrame([(1,)], "seller_id bigint"),
        "invoices": spark.createDataFrame([(2,)], "seller_id bigint"),
        "wallet_transactions": spark.createDataFrame([], "seller_id bigint"),
    }
    got = {r.table_name: (r.unknown_count, r.sample_ids) for r in E.unknown_seller_keys(tables).collect()}
    assert got == {"credits": (7, [3, 4, 5, 6, 7]), "leads": (0, []), "invoices": (1, [2]), "wallet_transactions": (0, [])}


def test_surrogate_ids_are_dense_and_stable(spark):
    folder = str(data_root() / "odd")
    a = loading.surrogate_row_ids(spark, folder)
    ids = [r.row_id for r in a.select("row_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    b = loading.surrogate_row_ids(spark, folder)
    assert a.exceptAll(b).count() == 0
    items = spark.read.parquet(os.path.join(folder, "invoice_items.parquet"))
    assert a.drop("row_id").exceptAll(items).count() == 0 and items.exceptAll(a.drop("row_id")).count() == 0


def test_clustered_layout_round_trip_and_statistics(spark, tmp_path):
    leads = spark.read.parquet(os.path.join(str(data_root() / "sf0.001"), "leads.parquet"))
    out = loading.write_clustered_leads(spark, leads, str(tmp_path / "leads"), table="leads_layout_test")
    assert out.drop("created_month").exceptAll(leads).count() == 0 and leads.exceptAll(out.drop("created_month")).count() == 0
    stats = spark.sql("DESCRIBE TABLE EXTENDED leads_layout_test").where(F.col("col_name") == "Statistics").collect()
    assert stats and "rows" in stats[0].data_type
    assert os.path.isdir(str(tmp_path / "leads"))
    assert any(name.startswith("created_month=") for name in os.listdir(str(tmp_path / "leads")))


def test_keyless_report_counts(spark):
    items = spark.createDataFrame(
        [("a", "Sales", Decimal("1")), ("a", "sales ", Decimal("1")), ("a", "sales", Decimal("2")), ("b", "fees", Decimal("1")), ("b", "fees", Decimal("1"))],
        "invoice_id string, item_type string, amount decimal(18,2)",
    )
    hist = spark.createDataFrame([(1, "paid", None), (1, "paid", None)], "credit_id bigint, status string, changed_at timestamp_ntz")
    chat = spark.createDataFrame([], "credit_id bigint, user_id bigint, role string, message_time timestamp_ntz, message string")
    got = {r.table_name: tuple(r)[1:] for r in E.keyless_duplicate_report(
        {"invoice_items": items, "credit_histories": hist, "credit_chat": chat}).collect()}
    assert got == {"invoice_items": (5, 4, 1, 1), "credit_histories": (2, 1, 1, 0), "credit_chat": (0, 0, 0, 0)}


def test_generic_quarantine_keeps_text_and_reasons(spark):
    from credence.sources.conform import quarantine_rows

    # Made-up seller export with a blank required name, a bad limit and a bad date.
    raw = spark.createDataFrame(
        [("1", "Ann", "GCC", "2024-01-02", "1500"), ("2", " ", "AFRQ", "2024-13-01", "x"), ("3", "Bo", "GCC", None, None)],
        "SELLER_ID string, seller_name string, market string, signup_date string, credit_limit string",
    )
    good, bad = quarantine_rows(raw, TABLE_SCHEMAS["sellers"])
    assert sorted(r.seller_id for r in good.collect()) == [1, 3]
    row = bad.first()
    assert row.seller_id == "2" and row.reasons == ["bad_credit_limit", "bad_signup_date", "missing_seller_name"]


def test_reconcile_counts(spark):
    from credence.operators.migration import reconcile_counts

    before = spark.createDataFrame([("a", 2), ("b", 3)], "table_name string, row_count bigint")
    after = spark.createDataFrame([("a", 2), ("b", 4)], "table_name string, row_count bigint")
    assert {r.table_name: r.counts_match for r in reconcile_counts(before, after).collect()} == {"a": "PASS", "b": "FAIL"}


def test_unknown_parent_keys_generic(spark):
    credits = spark.createDataFrame([(101, 1), (102, 4), (103, 4), (104, None)], "credit_id bigint, seller_id bigint")
    sellers = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    count, few = E.unknown_parent_keys(credits, sellers, "seller_id", parent_key="id")
    assert count.first().unknown_count == 1 and [r.seller_id for r in few.collect()] == [4]


def test_full_load_writes_its_summary_as_json_lines(spark, tmp_path):
    target = str(tmp_path / "store")
    summary = table_loads.load_tables(spark, str(data_root() / "sf0.001"), target)
    written = spark.read.schema(table_loads.REPORT_DDL).json(os.path.join(target, "_summary", "*"))
    assert written.exceptAll(summary).count() == 0 and summary.exceptAll(written).count() == 0
    assert summary.count() == 10


def test_batch_of_skips_writes_no_snapshot(spark, tmp_path):
    stored = _credits(spark, [(1, 10, Decimal("340.50"), dt.date(2024, 1, 1), None, "paid", "USD")])
    batch = _batch(spark, [("1", "10", "340.5", "2024-01-01", "", "paid", "usd", "f1.csv", 1, T0)])
    result = E.upsert_credit_batch(spark, batch, stored, str(tmp_path / "run"))
    assert result["table"] is None
    assert not os.path.exists(str(tmp_path / "run" / "snapshot"))
    summary = spark.read.json(result["summary"]).first()
    assert (summary.skipped, summary.inserted, summary.updated) == (1, 0, 0)


def test_export_table_round_trips(spark, tmp_path):
    from credence.sources.tables import export_table

    df = spark.createDataFrame([(1, "a,b"), (2, None)], "id bigint, name string")
    csv_path = export_table(df, str(tmp_path / "csv"), "csv")
    back = spark.read.option("header", True).schema("id bigint, name string").csv(csv_path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    json_path = export_table(df, str(tmp_path / "json"), "json")
    assert spark.read.schema("id bigint, name string").json(json_path).exceptAll(df).count() == 0
    with pytest.raises(ValueError):
        export_table(df, str(tmp_path / "x"), "xml")


def test_normalize_table_header_and_statuses(spark):
    from credence.sources.conform import normalize_table

    df = spark.createDataFrame([(" Paid\t", "X")], "` Status ` string, Other string")
    out = normalize_table(df, ["status"])
    assert out.columns == ["status", "other"]
    assert out.first().status == "paid" and out.first().other == "X"


def test_snapshot_store_publishes_only_on_request(spark, tmp_path):
    from credence.sources.store import SnapshotStore

    store = SnapshotStore(spark, str(tmp_path / "store"))
    schema = TABLE_SCHEMAS["account_managers"].struct
    assert store.create_if_absent("account_managers", schema) is True
    assert store.create_if_absent("account_managers", schema) is False
    empty = store.read("account_managers")
    assert empty.count() == 0 and empty.schema == schema
    first = store.write("account_managers", spark.createDataFrame([(1, "A", None, 2)], schema))
    hidden = store.write("account_managers", spark.createDataFrame([(9, "Z", None, 2)], schema), publish=False)
    assert first != hidden and store.current("account_managers") == first
    assert [r.am_id for r in store.read("account_managers").collect()] == [1]
    store.publish("account_managers", hidden)
    assert [r.am_id for r in store.read("account_managers").collect()] == [9]
    assert store.read("no_such_table") is None
