"""Currency conversion hand cases, intake decisions and the migration's publish/restore laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from credence.operators import currency as X
from credence.operators import migration as M
from credence.sources.schemas import CREDIT_UPDATES_DDL
from credence.sources.store import SnapshotStore

RATE_DDL = "rate_id bigint, from_currency string, to_currency string, rate decimal(12,6), effective_date date, created_at timestamp_ntz"


def _rates(spark, extra=()):
    d = dt.date(2025, 10, 1)
    rows = [
        (1, "SAR", "USD", Decimal("0.2665"), d, None), (2, "SAR", "EUR", Decimal("0.2458"), d, None),
        (3, "SAR", "AED", Decimal("0.9788"), d, None), (4, "SAR", "SAR", Decimal("1"), d, None),
        (5, "USD", "USD", Decimal("1"), d, None), (6, "USD", "SAR", Decimal("3.75"), d, None),
        # A rate dated after the report date must be ignored.
        (7, "SAR", "USD", Decimal("9.9999"), dt.date(2026, 1, 1), None),
        (8, "SAR", "USD", Decimal("0.2000"), dt.date(2025, 1, 1), None),
    ]
    return spark.createDataFrame(rows + list(extra), RATE_DDL)


def test_converted_amounts_round_half_up(spark):
    credits = spark.createDataFrame([(1, 5, Decimal("5000.00"), " sar"), (2, 5, None, None), (3, 99, Decimal("1.00"), "SAR")],
                                    "credit_id bigint, seller_id bigint, amount decimal(18,2), currency string")
    sellers = spark.createDataFrame([(5, "USD")], "seller_id bigint, preferred_currency string")
    got = {(r.credit_id, r.target_currency): r.converted_amount for r in X.converted_credit_amounts(credits, sellers, _rates(spark)).collect()}
    assert got[(1, "USD")] == Decimal("1332.50") and got[(1, "EUR")] == Decimal("1229.00")
    assert got[(1, "AED")] == Decimal("4894.00") and got[(1, "SAR")] == Decimal("5000.00")
    assert got[(2, "USD")] is None and (2, "SAR") in got and (2, "SAR") in got and (2, "USD") in got
    assert not any(k[0] == 3 for k in got)


def test_half_up_on_exact_halves(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("-0.125"),), (Decimal("2.675"),)], "x decimal(20,8)")
    from credence.functions.columns import round_half_up_money

    assert [r[0] for r in df.select(round_half_up_money(F.col("x"))).collect()] == [Decimal("0.13"), Decimal("-0.12"), Decimal("2.68")]


def test_seller_total_in_preferred_currency(spark):
    credits = spark.createDataFrame([(1, 5, Decimal("1000.00"), "USD"), (2, 5, Decimal("3750.00"), "SAR")],
                                    "credit_id bigint, seller_id bigint, amount decimal(18,2), currency string")
    sellers = spark.createDataFrame([(5, None)], "seller_id bigint, preferred_currency string")
    row = X.seller_totals_in_preferred_currency(credits, sellers, _rates(spark)).first()
    assert row.preferred_currency == "USD" and row.total_in_preferred == Decimal("1999.375")


def test_total_in_usd_counts_fallbacks(spark):
    credits = spark.createDataFrame([(1, Decimal("10.00"), "GBP"), (2, Decimal("100.00"), "SAR"), (3, None, "SAR")],
                                    "credit_id bigint, amount decimal(18,2), currency string")
    row = X.total_credits_in_usd(credits, _rates(spark)).first()
    assert row.total_usd == Decimal("36.65") and row.credit_rows == 2 and row.fallback_rows == 1


def test_latest_rates_ignore_future_and_rate_history(spark):
    latest = {(r.from_currency, r.to_currency): (r.rate, r.effective_date) for r in X.latest_rates(_rates(spark)).collect()}
    assert latest[("SAR", "USD")] == (Decimal("0.266500"), dt.date(2025, 10, 1))
    hist = X.rate_history(_rates(spark)).where("from_currency = 'SAR' AND to_currency = 'USD'").collect()
    assert {r.latest_date for r in hist} == {dt.date(2025, 10, 1)} and len(hist) == 2


def test_round_trip_needs_both_legs_on_the_date(spark):
    got = X.rate_round_trip(_rates(spark), "2025-10-01").collect()
    assert {(r.from_currency, r.to_currency) for r in got} == {("SAR", "USD"), ("USD", "SAR")}
    assert {r.round_trip for r in got} == {Decimal("0.9994")}


def test_rate_load_validates_and_numbers(spark):
    batch = spark.createDataFrame([
        (10, "USD", "EUR", Decimal("0.9"), dt.date(2025, 2, 1), None),
        (11, "USD", "EUR", Decimal("0.8"), dt.date(2025, 2, 1), None),   # same pair and date, larger id: dropped
        (12, "GBP", "USD", Decimal("1.2"), dt.date(2025, 1, 1), None),   # outside the domain
        (13, "EUR", "USD", Decimal("0"), dt.date(2025, 1, 1), None),     # not positive
        (14, "EUR", "USD", Decimal("1.1"), dt.date(2025, 1, 1), None),
        (15, "AED", "USD", Decimal("0.27"), dt.date(2025, 1, 1), None),
    ], RATE_DDL)
    got = [(r.rate_id, r.from_currency, r.to_currency, r.rate) for r in X.exchange_rate_load(batch).orderBy("rate_id").collect()]
    assert got == [(1, "AED", "USD", Decimal("0.270000")), (2, "EUR", "USD", Decimal("1.100000")), (3, "USD", "EUR", Decimal("0.900000"))]


def test_intake_modes(spark):
    t = dt.datetime(2025, 12, 3, 8, 0)
    # Requests made up for the test: a valid one, a mismatch, an unknown code, a missing currency and a bad amount.
    req = spark.createDataFrame([
        ("900", "5", "100.00", None, None, "new", "SAR", "f.csv", 1, t),
        ("901", "5", "100.00", None, None, "new", " eur ", "f.csv", 2, t),
        ("902", "5", "100.00", None, None, "new", "GBP", "f.csv", 3, t),
        ("903", "5", "100.00", None, None, "new", "", "f.csv", 4, t),
        ("904", "5", "0", None, None, "new", "SAR", "f.csv", 5, t),
        ("905", "77", "10", None, None, "new", "SAR", "f.csv", 6, t),
        ("1", "5", "10", None, None, "new", "SAR", "f.csv", 7, t),
    ], CREDIT_UPDATES_DDL)
    credits = spark.createDataFrame([(1,)], "credit_id bigint")
    sellers = spark.createDataFrame([(5, "SAR")], "seller_id bigint, preferred_currency string")
    got = {r.line_no: (r.accepted, r.reject_reason, r.currency, r.currency_mismatch) for r in X.credit_intake(req, credits, sellers).collect()}
    assert got == {
        1: (True, None, "SAR", False), 2: (True, None, "EUR", True), 3: (False, "unknown_currency", None, None),
        4: (True, None, "SAR", False), 5: (False, "bad_request", None, None), 6: (False, "unknown_seller", None, None),
    }
    strict = {r.line_no: r.reject_reason for r in X.credit_intake(req, credits, sellers, "strict").collect()}
    legacy = {r.line_no: r.currency for r in X.credit_intake(req, credits, sellers, "legacy").collect()}
    assert strict[4] == "missing_currency" and legacy[4] == "USD"


def _tables(spark):
    return {
        "credits": spark.createDataFrame([(1, None), (2, "EUR"), (2, "EUR")], "credit_id bigint, currency string"),
        "leads": spark.createDataFrame([(1, None)], "lead_id bigint, currency string"),
        "invoices": spark.createDataFrame([("a", "usd")], "invoice_id string, currency string"),
        "wallet_transactions": spark.createDataFrame([("w", None)], "transaction_id string, currency string"),
        "sellers": spark.createDataFrame([(1, None)], "seller_id bigint, preferred_currency string"),
    }


def test_migration_publishes_and_is_idempotent(spark, tmp_path):
    tables = _tables(spark)
    report = M.migrate_currency(spark, tables, str(tmp_path / "s1")).collect()
    assert all(r.published and r.counts_match == "PASS" and r.null_currency_after == 0 for r in report)
    store = SnapshotStore(spark, str(tmp_path / "s1"))
    migrated = {n: store.read(n) for n in M.MIGRATED_TABLES}
    verdict = {r.table_name: r.result for r in M.verify_default_currency(migrated).collect()}
    assert verdict["leads"] == "PASS" and verdict["credits"] == "FAIL" and verdict["invoices"] == "FAIL"
    M.migrate_currency(spark, migrated, str(tmp_path / "s2"))
    again = SnapshotStore(spark, str(tmp_path / "s2"))
    for n in M.MIGRATED_TABLES:
        assert again.read(n).exceptAll(migrated[n]).count() == 0 and migrated[n].exceptAll(again.read(n)).count() == 0


def test_failed_migration_keeps_the_original(spark, tmp_path):
    tables = _tables(spark)
    report = M.migrate_currency(spark, tables, str(tmp_path / "s"), default=None).collect()
    assert not any(r.published for r in report)
    store = SnapshotStore(spark, str(tmp_path / "s"))
    for n in M.MIGRATED_TABLES:
        assert store.read(n).exceptAll(tables[n]).count() == 0 and tables[n].exceptAll(store.read(n)).count() == 0


def test_restore_equals_snapshot(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "r"))
    credits = _tables(spark)["credits"]
    snap = store.write("credits", credits)
    store.write("credits", M.backfill_default(credits, "currency"))
    M.restore_snapshot(store, "credits", snap)
    restored = store.read("credits")
    assert restored.exceptAll(credits).count() == 0 and credits.exceptAll(restored).count() == 0


def test_constraint_violations(spark):
    tables = _tables(spark)
    tables["exchange_rates"] = spark.createDataFrame([
        (1, "USD", "EUR", Decimal("0.9"), dt.date(2025, 1, 1), None),
        (2, "USD", "EUR", Decimal("-1"), dt.date(2025, 1, 1), None),
        (2, "usd", None, Decimal("1"), dt.date(2025, 2, 1), None),
    ], RATE_DDL)
    got = {(r.table_name, r.row_key, r.violation) for r in M.constraint_violations(tables).collect()}
    assert ("credits", "2", "duplicate_key") in got and ("credits", "1", "currency_missing") in got
    assert ("invoices", "a", "currency_domain") in got
    assert {(k, v) for t, k, v in got if t == "exchange_rates"} == {
        ("1", "duplicate_pair_date"), ("2", "duplicate_pair_date"), ("2", "rate_not_positive"), ("2", "currency_domain"),
        ("2", "required_missing"), ("2", "duplicate_key")}


def test_constraints_are_checked_in_one_aggregate_per_table(spark):
    """Repeated and NULL keys are judged without joining a table with its own keys, which would sort all of it."""
    rows = [(1, "USD"), (2, "USD"), (2, None), (3, "usd"), (3, "usd"), (None, None), (None, None)]
    found = M.constraint_violations({"credits": spark.createDataFrame(rows, "credit_id bigint, currency string")})
    assert sorted((r.row_key or "", r.violation) for r in found.collect()) == [
        ("", "currency_missing"), ("2", "currency_missing"), ("2", "duplicate_key"), ("3", "currency_domain"), ("3", "duplicate_key"),
    ]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_lookup_records_by_list_or_frame(spark):
    leads = spark.createDataFrame([(1, " eur"), (2, None), (3, "SAR")], "lead_id bigint, currency string")
    got = {r.lead_id: r.currency for r in X.lookup_records(leads, "lead_id", [2, 2, 3, 99]).collect()}
    assert got == {2: "USD", 3: "SAR"}
    ids = spark.createDataFrame([(1,), (1,)], "id bigint")
    assert [tuple(r) for r in X.lookup_records(leads, "lead_id", ids).collect()] == [(1, "EUR")]
    sellers = spark.createDataFrame([(5, None)], "seller_id bigint, preferred_currency string")
    assert X.lookup_records(sellers, "seller_id", [5], "preferred_currency").first().preferred_currency == "USD"


def test_generic_totals_on_invoice_sales(spark):
    inv = spark.createDataFrame([("a", Decimal("100.00"), "SAR"), ("b", Decimal("5.00"), None), ("c", None, "SAR")],
                                "invoice_id string, sales_amount decimal(18,2), currency string")
    row = X.total_in_base(inv, _rates(spark), amount="sales_amount").first()
    assert row.total == Decimal("31.65") and row.rows == 2 and row.fallback_rows == 0
    got = {r.currency: (r.total_in_currency, r.total_in_base) for r in X.totals_by_currency(inv, _rates(spark), amount="sales_amount").collect()}
    assert got == {"SAR": (Decimal("100.00"), Decimal("26.65")), "USD": (Decimal("5.00"), Decimal("5.00"))}


def test_totals_beyond_eighteen_digits(spark):
    credits = spark.range(300).selectExpr("id as credit_id", "1L as seller_id", "cast('9000000000000000.01' as decimal(18,2)) as amount", "'EUR' as currency")
    rates = spark.sql("select 1L as rate_id, 'EUR' as from_currency, 'USD' as to_currency, cast(1.5 as decimal(12,6)) as rate, date'2023-01-01' as effective_date, timestamp_ntz'2023-01-01' as created_at")
    total = Decimal("9000000000000000.01") * 300
    assert X.total_credits_in_usd(credits, rates).first().total_usd == total * Decimal("1.5")
    found = X.credit_totals_by_currency(credits, rates).first()
    assert (found.total_in_currency, found.total_in_usd) == (total, total * Decimal("1.5"))


def test_tables_switch_together_or_not_at_all(spark, tmp_path, monkeypatch):
    store = SnapshotStore(spark, str(tmp_path / "s"))
    seen = lambda: [store.read(n).first()[0] for n in ("a", "b", "c")]
    version = lambda n: spark.range(n, n + 1)
    for n in ("a", "b", "c"):
        store.write(n, version(1))
    new = {n: store.write(n, version(2), publish=False) for n in ("a", "b")}
    write = store._write_text
    monkeypatch.setattr(store, "_write_text", lambda path, text: write(path, text[:10]) or 1 / 0)  # stops within the file
    with pytest.raises(ZeroDivisionError):
        store.publish_together(new)
    assert seen() == [1, 1, 1]
    monkeypatch.undo()
    store.publish_together(new)
    assert seen() == [2, 2, 1]
    store.write("a", version(3))
    store.publish_together({"c": store.write("c", version(4), publish=False)})
    assert seen() == [3, 2, 4]
