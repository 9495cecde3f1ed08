"""Status periods, repayment and leads of credits, by hand and against a plain loop."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from credence.operators.lifecycle import credit_lead_uplift, credit_repayment_aging, credit_status_timeline, repayment_curves

CREDITS = "credit_id bigint, seller_id bigint, amount decimal(18,2), issue_date date, due_date date, status string, currency string"
INVOICES = "seller_id bigint, period_end date, credits_due decimal(18,2), currency string"
RATES = "from_currency string, to_currency string, rate decimal(12,6), effective_date date"


def at(day, second=0):
    return dt.datetime(2025, 3, day, 0, 0, second)


def test_periods_of_a_credit(spark):
    events = [
        (1, "new", at(1)), (1, " New", at(2)), (1, "approved", at(3)), (1, "inreview", at(3)), (1, "approved", at(3)), (1, "inreview", at(5, 7)),
        (1, "new", at(6)), (1, None, at(7)), (1, "paid", None), (2, "paid", at(1) + dt.timedelta(microseconds=999_999)), (2, "new", at(1, 1)), (None, "new", at(1)),
    ]
    found = credit_status_timeline(spark.createDataFrame(events + events[:5], "credit_id bigint, status string, changed_at timestamp_ntz"))
    day = 86400
    assert sorted(map(tuple, found.where("credit_id is not null").collect())) == [
        (1, 1, "new", at(1), at(3), 2 * day), (1, 2, "inreview", at(3), at(6), 3 * day), (1, 3, "new", at(6), None, None),
        (2, 1, "paid", at(1) + dt.timedelta(microseconds=999_999), at(1, 1), 0), (2, 2, "new", at(1, 1), None, None),
    ]
    assert found.where("credit_id is null").count() == 1


def test_repayments_settle_the_oldest_credit_first(spark):
    rng = random.Random(4)
    day = lambda: dt.date(2025, rng.randint(1, 12), rng.choice([1, 1, 15]))
    money = lambda: Decimal(rng.randint(-500, 90_000)) / 100
    credits = [(i, rng.choice([1, 1, 1, 2, 3, None]), money(), day(), rng.choice([day(), None]), rng.choice(["paid", " Approved", "new"]), rng.choice(["USD", None, " eur", "GBP"])) for i in range(200)]
    invoices = [(rng.choice([1, 2, 4]), rng.choice([day(), None]), rng.choice([money(), None]), rng.choice(["EUR", None])) for _ in range(60)] + [(3, dt.date(2025, 1, 1), Decimal(-9), None)]
    rates = [("EUR", "USD", Decimal("1.1234"), dt.date(2025, 1, 1)), ("EUR", "USD", Decimal("9"), dt.date(2026, 1, 1)), ("USD", "EUR", Decimal("0.9"), dt.date(2025, 1, 1))]
    as_of, rate = dt.date(2025, 12, 1), {"EUR": Decimal("1.1234")}
    usd = lambda amount, currency: amount * rate.get((currency or "").strip().upper(), 1)

    funds = defaultdict(Decimal)
    for seller, end, due, currency in invoices:
        if end and end <= as_of:
            funds[seller] += usd(due or 0, currency)
    funds = defaultdict(Decimal, {k: max(v, Decimal(0)) for k, v in funds.items()})
    expected = []
    for credit, seller, amount, issued, due, status, currency in sorted(credits, key=lambda c: (c[3], c[0])):
        if seller and amount > 0 and issued <= as_of and status != "new":
            owed = usd(amount, currency)
            part = min(owed, funds[seller])
            funds[seller] -= part
            expected.append((credit, seller, owed, part, owed - part, (as_of - due).days if owed > part and due and due < as_of else 0))

    found = credit_repayment_aging(spark.createDataFrame(credits, CREDITS), spark.createDataFrame(invoices, INVOICES), spark.createDataFrame(rates, RATES))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert {t for _, t in found.dtypes if t.startswith("decimal")} == {"decimal(38,8)"}


SELLERS = "seller_id bigint, market string, signup_date date"


def test_curve_runs_through_months_without_repayment(spark):
    issued = lambda month: dt.date(2025, month, 31 if month in (8, 10) else 1)
    credits = [
        (1, 1, Decimal(10), issued(8), None, "paid", "EUR"), (2, 1, Decimal(30), issued(8), None, "approved", None), (3, 1, Decimal(7), issued(8), None, "paid", None),
        (4, 9, Decimal(7), issued(10), None, "paid", None), (5, 1, Decimal(7), issued(12), None, "deposit", None), (6, 1, Decimal(0), issued(9), None, "paid", None),
        (7, 1, Decimal(10), issued(8), None, "deposit", None),
    ]
    events = [(1, " Paid", dt.datetime(2025, 10, 31, 23)), (1, "paid", dt.datetime(2025, 11, 2)), (2, "new", at(1)), (7, "paid", at(1)), (3, "paid", None)]
    frame = spark.createDataFrame
    found = repayment_curves(
        frame(credits, CREDITS), frame([(1, " ksa", None)], SELLERS), frame(events + events, "credit_id bigint, status string, changed_at timestamp_ntz"),
        frame([("EUR", "USD", Decimal(2), dt.date(2025, 1, 1))], RATES),
    )
    august, october = dt.date(2025, 8, 1), dt.date(2025, 10, 1)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1:3]) == [
        ("KSA", august, 0, 3, 60, 1, 10, 10 / 60, 1), ("KSA", august, 1, 3, 60, 1, 10, 10 / 60, 1), ("KSA", august, 2, 3, 60, 2, 30, 0.5, 1),
        ("KSA", august, 3, 3, 60, 2, 30, 0.5, 1), (None, october, 0, 0, 0, 0, 0, None, 1), (None, october, 1, 0, 0, 0, 0, None, 1),
    ]


def test_leads_before_and_after_each_credit(spark):
    frame, day = spark.createDataFrame, lambda n: dt.date(2025, 3, n)
    # With periods of two days: sellers 1 and 2 sell in one market, seller 3 signed up too late.
    credits = [(1, 1, None, day(5), None, "paid", None), (2, 1, None, day(5), None, "deposit", None), (3, 2, None, day(8), None, "paid", None), (4, 2, None, day(9), None, "paid", None),
               (5, 3, None, day(5), None, "paid", None), (6, 1, None, None, None, "paid", None), (7, 4, None, day(5), None, "paid", None), (8, 1, None, day(5), None, "new", None)]
    sellers = [(1, "ksa", day(3)), (2, "KSA ", day(1)), (3, "KSA", day(4)), (4, None, day(1))]
    leads = [(1, at(2, 59), "confirmed", 9), (1, at(3), " Confirmed", 1), (1, at(5), "confirmed", 2), (1, at(6), "confirmed", None), (1, at(7), "confirmed", 9), (1, at(6), "new", 9), (2, at(7), "confirmed", 4)]
    leads = frame([(s, t, st, None if a is None else Decimal(a)) for s, t, st, a in leads], "seller_id bigint, created_at timestamp_ntz, status string, amount decimal(18,2)")
    found = credit_lead_uplift(frame(credits, CREDITS), leads, frame(sellers, SELLERS), days=2, as_of=day(10))
    assert sorted(map(tuple, found.collect()), key=str) == [("KSA", 3, 3, 4, 6, 4, 2, 4 / 3 - 1), (None, 1, 0, 0, 0, 0, 0, None)]
