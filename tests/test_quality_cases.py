"""Hand cases and brute-force checks for the data-quality rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from credence.operators import quality as Q

D = dt.date


@pytest.mark.parametrize("total, issues, score", [(300, 110, 63.33), (800, 1104, 0.0), (27600, 206, 99.25), (8, 1, 87.5)])
def test_scorecard_score(spark, total, issues, score):
    df = spark.createDataFrame([(total, max(total - issues, 0))], "total long, clean long")
    assert df.select(Q.half_even_ratio(F.col("clean") * 100, F.col("total"), 2)).first()[0] == score


def test_half_even_ties(spark):
    # 1/8 = 0.125 -> 0.12 and 3/8 = 0.375 -> 0.38 at two decimals.
    df = spark.createDataFrame([(1, 8), (3, 8)], "n long, d long")
    assert [r[0] for r in df.select(Q.half_even_ratio("n", "d", 2)).collect()] == [0.12, 0.38]


def _invoices(spark, rows):
    return spark.createDataFrame(
        rows,
        "invoice_id string, seller_id bigint, period_start date, sales_amount decimal(18,2), fees decimal(18,2), "
        "credits_due decimal(18,2), from_balance decimal(18,2), total decimal(18,2)",
    )


def test_fee_ratio_bounds_and_zero_sales(spark):
    inv = _invoices(spark, [
        ("a", 1, D(2024, 1, 7), Decimal("100.00"), Decimal("5.00"), Decimal("0"), Decimal("0"), Decimal("95.00")),
        ("b", 1, D(2024, 1, 7), Decimal("100.00"), Decimal("40.00"), Decimal("0"), Decimal("0"), Decimal("60.00")),
        ("c", 1, D(2024, 1, 7), Decimal("100.00"), Decimal("4.99"), Decimal("0"), Decimal("0"), Decimal("95.01")),
        ("d", 1, D(2024, 1, 7), Decimal("100.00"), Decimal("40.01"), Decimal("0"), Decimal("0"), Decimal("59.99")),
        ("e", 1, D(2024, 1, 7), Decimal("0.00"), Decimal("3.00"), Decimal("0"), Decimal("0"), Decimal("-3.00")),
        ("f", 1, D(2024, 1, 7), None, Decimal("3.00"), Decimal("0"), Decimal("0"), Decimal("-3.00")),
    ])
    assert sorted(r.id for r in Q.fee_ratio_outliers(inv).collect()) == ["c", "d"]


def test_invoice_arithmetic_null_terms_and_null_total(spark):
    inv = _invoices(spark, [
        ("ok", 1, D(2024, 1, 7), Decimal("100.00"), Decimal("10.00"), Decimal("20.00"), Decimal("-5.00"), Decimal("65.00")),
        ("off", 1, D(2024, 1, 7), Decimal("100.00"), Decimal("10.00"), Decimal("20.00"), Decimal("-5.00"), Decimal("75.00")),
        ("nullterm", 1, D(2024, 1, 7), None, Decimal("10.00"), Decimal("20.00"), Decimal("5.00"), Decimal("0.00")),
        ("nullboth", 1, D(2024, 1, 7), None, Decimal("10.00"), Decimal("20.00"), Decimal("5.00"), None),
        ("nulltotal", 1, D(2024, 1, 7), Decimal("100.00"), Decimal("10.00"), Decimal("20.00"), Decimal("5.00"), None),
    ])
    assert sorted(r.id for r in Q.invoice_arithmetic_errors(inv, None).collect()) == ["nulltotal", "off"]


def test_invoice_total_from_items_when_no_total_column(spark):
    inv = _invoices(spark, [("x", 1, D(2024, 1, 7), None, None, None, None, None), ("y", 1, D(2024, 1, 7), None, None, None, None, None)]).drop("total")
    items = spark.createDataFrame([("x", "sales", Decimal("10.00")), ("x", "fees", Decimal("-2.50")), ("x", "fees", None)],
                                  "invoice_id string, item_type string, amount decimal(18,2)")
    got = {r.invoice_id: r.invoice_total for r in Q.invoice_totals(inv, items).collect()}
    assert got == {"x": Decimal("7.50"), "y": Decimal("0.00")}
    assert {r.invoice_total for r in Q.invoice_totals(inv, None).collect()} == {None}
    assert Q.invoice_arithmetic_errors(inv.withColumn("sales_amount", F.lit(1).cast("decimal(18,2)")), None).count() == 0


def test_conversion_extremes_needs_ten_leads(spark):
    rows = [(i, 1, "confirmed") for i in range(9)] + [(100 + i, 2, "confirmed") for i in range(10)] + \
           [(200 + i, 3, "confirmed" if i == 0 else "pending") for i in range(10)] + [(300, None, "confirmed")]
    leads = spark.createDataFrame(rows, "lead_id bigint, seller_id bigint, status string")
    assert sorted(r.id for r in Q.conversion_extremes(leads).collect()) == ["2"]


def test_wallet_reconciliation_signed_base(spark):
    wallet = spark.createDataFrame(
        [("w1", 1, Decimal("100.00")), ("w2", 2, Decimal("50.00")), ("w3", 3, Decimal("10.00")), ("w4", 4, Decimal("100.40"))],
        "transaction_id string, seller_id bigint, amount decimal(18,2)",
    )
    inv = _invoices(spark, [
        ("a", 1, D(2024, 1, 7), None, None, None, None, Decimal("200.00")),
        ("b", 2, D(2024, 1, 7), None, None, None, None, Decimal("-10.00")),
        ("c", 4, D(2024, 1, 7), None, None, None, None, Decimal("100.00")),
    ])
    got = sorted(r.id for r in Q.wallet_invoice_reconciliation(wallet, inv, None).collect())
    # Seller 2 has a negative and seller 3 a zero invoice sum: never flagged.  Seller 4 is within 0.5%.
    assert got == ["1"]
    got_abs = sorted(r.id for r in Q.wallet_invoice_reconciliation(wallet, inv, None, absolute_base=True).collect())
    assert got_abs == ["1", "2"]


def _brute_window_sums(credits, invoices):
    by_seller = {}
    for c in credits:
        if c[1] is not None:
            by_seller.setdefault(c[1], []).append(c)
    out = {}
    for seller, cs in by_seller.items():
        cs.sort(key=lambda c: (c[3] is None, c[3] or D.min, c[0]))
        for i, c in enumerate(cs):
            nxt = cs[i + 1][3] if i + 1 < len(cs) else None
            due = c[4]
            end = min([x for x in (nxt, due) if x is not None], default=None)
            if c[2] is None:
                continue
            total = sum(
                (inv[2] for inv in invoices
                 if inv[0] == seller and inv[1] is not None
                 and (c[3] is None or inv[1] >= c[3]) and (end is None or inv[1] < end)),
                Decimal("0.00"),
            )
            out[c[0]] = (end, total)
    return out


def test_credit_windows_match_brute_force_on_edge_cases(spark):
    credits = [
        (1, 7, Decimal("100.00"), D(2024, 1, 1), D(2024, 3, 1)),
        (2, 7, Decimal("100.00"), D(2024, 1, 15), D(2024, 1, 20)),
        (3, 7, Decimal("100.00"), D(2024, 1, 15), D(2024, 2, 20)),   # same day as 2: 2 gets an empty window
        (4, 7, None, D(2024, 2, 1), D(2024, 3, 1)),                    # NULL amount ends 3's window, has no row
        (5, 7, Decimal("100.00"), D(2024, 2, 10), None),              # open due date
        (6, 7, Decimal("100.00"), None, D(2024, 1, 10)),               # NULL issue date: open lower bound
        (7, 7, Decimal("100.00"), None, None),
        (8, 8, Decimal("100.00"), D(2024, 1, 10), D(2024, 1, 5)),    # due before issue: empty
        (9, None, Decimal("100.00"), D(2024, 1, 1), D(2024, 2, 1)),
        (10, 9, Decimal("100.00"), D(2024, 1, 1), D(2024, 2, 1)),    # no invoices
    ]
    invoices = [
        (7, D(2024, 1, 1), Decimal("10.00")),    # on 1's issue day: counts for 1
        (7, D(2024, 1, 15), Decimal("20.00")),   # on 1's window end: belongs to 3
        (7, D(2024, 1, 21), Decimal("30.00")),
        (7, D(2024, 2, 10), Decimal("40.00")),
        (7, D(2024, 5, 1), Decimal("50.00")),
        (7, None, Decimal("60.00")),
        (7, D(2023, 12, 1), Decimal("5.00")),
        (8, D(2024, 1, 7), Decimal("70.00")),
    ]
    cdf = spark.createDataFrame(credits, "credit_id bigint, seller_id bigint, amount decimal(18,2), issue_date date, due_date date")
    idf = spark.createDataFrame(
        [(f"i{n}", s, p, t) for n, (s, p, t) in enumerate(invoices)],
        "invoice_id string, seller_id bigint, period_start date, total decimal(18,2)",
    )
    got = {r.credit_id: (r.window_end, r.invoice_sum) for r in Q.credit_window_totals(cdf, idf, None).collect()}
    assert got == _brute_window_sums(credits, invoices)
    assert got[2] == (D(2024, 1, 15), Decimal("0.00")) and got[1][1] == Decimal("10.00")


def test_latest_status_ties_and_nulls(spark):
    h = spark.createDataFrame(
        [
            (1, " Paid", dt.datetime(2024, 1, 2)), (1, "approved", dt.datetime(2024, 1, 2)), (1, "new", dt.datetime(2024, 1, 1)),
            (2, None, dt.datetime(2024, 1, 2)), (3, "paid", None), (4, "cancelled", dt.datetime(2024, 1, 1)),
            (4, "cancelled", dt.datetime(2024, 1, 1)),
        ],
        "credit_id bigint, status string, changed_at timestamp_ntz",
    )
    got = {r.credit_id: r.latest_status for r in Q.latest_credit_status(h).collect()}
    assert got == {1: "paid", 4: "cancelled"}


def test_status_expectations(spark):
    windows = spark.createDataFrame(
        [
            (1, Decimal("583.37"), D(2026, 1, 1), Decimal("479.59")),
            (2, Decimal("322.93"), D(2026, 1, 1), Decimal("-20175.21")),
            (3, Decimal("100.00"), D(2025, 1, 1), Decimal("0.00")),
            (4, Decimal("100.00"), D(2026, 1, 1), Decimal("100.00")),
            (5, Decimal("100.00"), D(2025, 1, 1), Decimal("0.00")),
        ],
        "credit_id bigint, amount decimal(18,2), due_date date, invoice_sum decimal(28,2)",
    )
    latest = spark.createDataFrame([(5, "paid")], "credit_id bigint, latest_status string")
    got = {r.credit_id: r.expected_status for r in Q.expected_credit_status(windows, latest).collect()}
    assert got == {1: "approved", 2: "inreview", 3: "cancelled", 4: "paid", 5: "paid"}


def test_approximate_fences_stay_inside_the_allowed_band(spark):
    import random

    random.seed(7)
    values = [Decimal(random.randint(100, 100000)) / 100 for _ in range(5000)] + [Decimal("500.00")] * 300
    credits = spark.createDataFrame([(i, 1, v) for i, v in enumerate(values)] + [(99999, 1, None)],
                                    "credit_id bigint, seller_id bigint, amount decimal(18,2)")
    got = {int(r.id) for r in Q.credit_amount_outliers_approx(credits).collect()}
    ordered = sorted(values)
    n = len(ordered)

    def q(p):
        pos = p * (n - 1)
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        return float(ordered[lo]) + (float(ordered[hi]) - float(ordered[lo])) * (pos - lo)

    must = {i for i, v in enumerate(values) if float(v) < q(0.009) or float(v) > q(0.991)}
    never = {i for i, v in enumerate(values) if q(0.011) <= float(v) <= q(0.989)}
    assert must <= got and not (got & never) and 99999 not in got
    exact = {int(r.id) for r in Q.credit_amount_outliers(credits).collect()}
    assert must <= exact and not (exact & never)


def test_history_time_alias_and_history_switch(spark):
    h = spark.createDataFrame([(1, "paid", dt.datetime(2024, 1, 2))], "credit_id bigint, status string, event_time timestamp_ntz")
    assert [(r.credit_id, r.latest_status) for r in Q.latest_credit_status(h).collect()] == [(1, "paid")]
    credits = spark.createDataFrame([(1, 7, Decimal("100.00"), D(2024, 1, 1), D(2030, 1, 1), "paid")],
                                    "credit_id bigint, seller_id bigint, amount decimal(18,2), issue_date date, due_date date, status string")
    inv = spark.createDataFrame([], "invoice_id string, seller_id bigint, period_start date, total decimal(18,2)")
    assert Q.credit_status_mismatch(credits, inv, None, h).count() == 0
    assert [r.detail for r in Q.credit_status_mismatch(credits, inv, None, h, use_history=False).collect()] == [
        "status paid expected inreview (window sum 0.00, amount 100.00)"
    ]
