"""Credit requests decided within the sellers' limits."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pandas as pd

from credence.operators.credit_limits import credit_limit_approval, issue_within_limits, within_limits
from credence.sources.store import SnapshotStore

CREDITS = "credit_id bigint, seller_id bigint, amount decimal(18,2), issue_date date, due_date date, status string, currency string"
REQUESTS = "credit_id string, seller_id string, amount string, issue_date string, due_date string, status string, currency string, source_file string, line_no bigint, arrived_at timestamp_ntz"
SELLERS = "seller_id bigint, credit_limit decimal(18,2), preferred_currency string"
RATES = "from_currency string, to_currency string, rate decimal(12,6), effective_date date"
DAY = dt.date(2025, 6, 1)


def tables(spark):
    credits = spark.createDataFrame([(1, 1, Decimal(40), DAY, None, "paid", "EUR"), (2, 9, Decimal(5), DAY, None, "new", None)], CREDITS)
    sellers = spark.createDataFrame([(1, Decimal(100), " usd"), (2, None, "EUR"), (3, Decimal(0), None)], SELLERS)
    rates = spark.createDataFrame([("EUR", "USD", Decimal("1.5"), DAY), ("USD", "EUR", Decimal("0.5"), DAY)], RATES)
    return credits, sellers, rates


def asked(credit, seller, amount, currency, line, hour):
    """A request made up for the test."""
    return (str(credit), str(seller), str(amount), None, "2026-01-31", "any", currency, "a", line, dt.datetime(2025, 11, 30, hour))


LINES = [
    asked(10, 1, 30, None, 1, 1), asked(11, 1, 20, None, 2, 2), asked(12, 1, "6.66", "EUR", 3, 3), asked(13, 1, "0.02", None, 4, 4), asked(14, 1, "0.01", None, 5, 5),
    asked(20, 2, 10, "USD", 6, 1), asked(30, 3, 1, None, 7, 1), asked(1, 1, 1, None, 8, 0), asked(40, 8, 1, None, 9, 0),
    asked(15, 1, 99, None, 10, 0), asked(15, 1, "0.01", None, 11, 6),
]
# Seller 1 has used 60 of its 100.
DECIDED = {
    10: (30, 60, True), 11: (20, 90, False), 12: (Decimal("9.99"), 90, True), 13: (Decimal("0.02"), Decimal("99.99"), False), 14: (Decimal("0.01"), Decimal("99.99"), True),
    15: (Decimal("0.01"), 100, False), 20: (5, 0, True), 30: (1, 0, False),
}


def test_a_smaller_request_passes_after_a_declined_one(spark):
    credits, sellers, rates = tables(spark)
    found = credit_limit_approval(spark.createDataFrame(LINES[::-1] + LINES[:4], REQUESTS), credits, sellers, rates).collect()
    assert {r.credit_id: (r.amount_in_preferred, r.used_before, r.approved) for r in found} == DECIDED and len(found) == len(DECIDED)
    assert credit_limit_approval(spark.createDataFrame([], REQUESTS), credits, sellers, rates).count() == 0


def test_approved_credits_are_issued_once(spark, tmp_path):
    credits, sellers, rates = tables(spark)
    store = SnapshotStore(spark, str(tmp_path))
    store.write("credits", credits)
    batch = spark.createDataFrame(LINES, REQUESTS)
    assert issue_within_limits(store, batch, sellers, rates).where("approved").count() == 4
    assert issue_within_limits(store, batch, sellers, rates).where("approved").count() == 0
    issued = {r.credit_id: tuple(r)[1:] for r in store.read("credits").collect()}
    assert sorted(issued) == [1, 2, 10, 12, 14, 20]
    assert issued[12] == (1, Decimal("6.66"), dt.date(2025, 11, 30), dt.date(2026, 1, 31), "new", "EUR")


def test_decisions_do_not_depend_on_page_borders():
    rng = random.Random(3)
    rows = sorted(((rng.randint(1, 4), Decimal(7), Decimal(rng.randint(1, 40)), None) for _ in range(300)), key=lambda r: r[0])
    rows = [(s, u, a, None if s == 3 else Decimal(300 * s)) for s, u, a, _ in rows]
    used, expected = defaultdict(lambda: Decimal(7)), []
    for seller, _, amount, limit in rows:
        fits = limit is None or used[seller] + amount <= limit
        expected.append((used[seller], fits))
        used[seller] += amount if fits else 0
    frame = pd.DataFrame(rows, columns=["seller_id", "used", "amount_in_preferred", "credit_limit"], dtype=object)
    for size in (1, 7, 300):
        pages = within_limits(frame[i:i + size] for i in range(0, len(rows), size))
        assert [(b, a) for page in pages for b, a in zip(page["used_before"], page["approved"])] == expected
