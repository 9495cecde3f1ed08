"""Intake of requested wallet transactions."""

import datetime as dt
from decimal import Decimal

from credence.operators.wallet import book_wallet_requests, payout_gap_periods, wallet_intake
from credence.sources.store import MAX_FOLDERS, SnapshotStore

REQUESTS = "transaction_id string, seller_id string, type string, amount string, currency string, source_file string, line_no bigint, arrived_at timestamp_ntz"
WALLET = "transaction_id string, seller_id bigint, type string, amount decimal(18,2), created_at timestamp_ntz, currency string"
EARLY, LATE = dt.datetime(2025, 12, 1, 6), dt.datetime(2025, 12, 2, 6)


def tables(spark):
    sellers = spark.createDataFrame([(1, " eur"), (2, None), (3, "")], "seller_id bigint, preferred_currency string")
    wallet = spark.createDataFrame([("booked", 1, "topup", Decimal("1.00"), EARLY, None)], WALLET)
    return wallet, sellers


def test_first_failing_check_and_order_of_arrival(spark):
    # Requests made up for the test.
    lines = [
        (" new ", "1", " TopUp", "12.5", None, "b", 1, LATE), ("new", "1", "topup", "99", "usd", "a", 9, LATE),
        ("new", "1", "topup", "7", "GBP", "a", 1, EARLY), ("booked", "1", "topup", "1", None, "a", 2, EARLY),
        ("", "1", None, "1", None, "a", 3, EARLY), ("x1", "1", None, "1,250.00", None, "a", 4, EARLY), ("x2", "9", None, "1", "GBP", "a", 5, EARLY),
        ("x3", "2", None, "-5", "", "a", 6, EARLY), ("x4", "3", None, "1" * 17, None, "a", 7, EARLY), ("x5", "3", None, "1", "SAR", "a", 8, EARLY),
    ]
    wallet, sellers = tables(spark)
    found = wallet_intake(spark.createDataFrame(lines + lines[:3], REQUESTS), wallet, sellers).collect()
    assert len(found) == len(lines)
    reasons = {(r.source_file, r.line_no): r.reject_reason for r in found if not r.accepted}
    assert reasons == {
        ("b", 1): "duplicate", ("a", 1): "unknown_currency", ("a", 2): "duplicate", ("a", 3): "bad_request",
        ("a", 4): "bad_request", ("a", 5): "unknown_seller", ("a", 7): "bad_request",
    }
    taken = {r.transaction_id: (r.seller_id, r.type, r.amount, r.currency, r.currency_mismatch, r.created_at) for r in found if r.accepted}
    assert taken == {
        "new": (1, "topup", Decimal("99.00"), "USD", True, LATE), "x3": (2, None, Decimal("-5.00"), "USD", False, EARLY),
        "x5": (3, None, Decimal("1.00"), "SAR", True, EARLY),
    }


def test_requests_are_booked_once(spark, tmp_path):
    wallet, sellers = tables(spark)
    store = SnapshotStore(spark, str(tmp_path))
    store.write("wallet_transactions", wallet)
    batch = spark.createDataFrame([("a1", "1", "topup", "2", None, "a", 1, EARLY), ("a2", "2", "topup", "3", None, "a", 2, EARLY)], REQUESTS)
    assert book_wallet_requests(store, batch, sellers).where("accepted").count() == 2
    after = store.current("wallet_transactions")
    assert book_wallet_requests(store, batch, sellers).where("reject_reason = 'duplicate'").count() == 2
    assert store.current("wallet_transactions") == after and len(after.splitlines()) == 2
    booked = {r.transaction_id: (r.amount, r.currency) for r in store.read("wallet_transactions").collect()}
    assert booked == {"booked": (Decimal("1.00"), None), "a1": (Decimal("2.00"), "EUR"), "a2": (Decimal("3.00"), "USD")}


def test_appended_folders_are_merged(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    one = spark.range(1)
    one.write.parquet(str(tmp_path / "one"))
    store.publish("t", "\n".join([str(tmp_path / "one")] * (MAX_FOLDERS - 1)))
    store.append("t", one)
    assert len(store.current("t").splitlines()) == MAX_FOLDERS
    store.append("t", one)
    assert len(store.current("t").splitlines()) == 1 and store.read("t").count() == MAX_FOLDERS + 1


def test_gap_opens_closes_and_lasts_without_movement(spark):
    day = lambda month, n: dt.date(2025, month, n)
    # Sundays: 5, 12, 19 and 26 January, 2 February. An invoice is due from the Sunday after its period.
    invoices = [(1, day(1, 4), 100), (1, day(1, 18), 100), (2, day(1, 4), 100), (3, day(1, 4), -5), (None, day(1, 4), 9), (4, None, 9), (4, day(2, 8), 9)]
    paid = [(1, day(1, 11), 100, " Invoice_Payout"), (1, day(2, 2), 100, "invoice_payout"), (2, day(1, 12), 99, "invoice_payout"), (2, day(1, 12), 1, "topup"), (2, day(1, 20), None, "invoice_payout")]
    invoices = spark.createDataFrame([(s, d, Decimal(x)) for s, d, x in invoices], "seller_id long, period_end date, total decimal(18,2)")
    wallet = spark.createDataFrame([(s, d, x and Decimal(x), t) for s, d, x, t in paid], "seller_id long, created_at date, amount decimal(18,2), type string")
    found = payout_gap_periods(wallet, invoices, None, day(2, 9))
    assert sorted(map(tuple, found.collect())) == [
        (1, day(1, 19), day(1, 26), 2, -100, -100, False), (2, day(1, 5), day(2, 2), 5, -100, -1, True),
    ]
    assert payout_gap_periods(wallet.limit(0), invoices.limit(0), None).count() == 0
