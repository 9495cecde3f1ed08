"""Randomised checks of the as-of operators against brute-force Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from credence.operators import quality as Q
from tests.test_quality_cases import _brute_window_sums

DAY0 = dt.date(2024, 1, 1)
days = st.one_of(st.none(), st.integers(0, 40).map(lambda d: DAY0 + dt.timedelta(days=d)))
sellers_ = st.sampled_from([1, 2, None])
amounts = st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: Decimal(c) / 100))

credit_rows = st.lists(st.tuples(sellers_, amounts, days, days), min_size=1, max_size=12)
invoice_rows = st.lists(st.tuples(sellers_, days, st.integers(-5000, 50000).map(lambda c: Decimal(c) / 100)), max_size=15)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(credit_rows, invoice_rows)
def test_window_totals_equal_brute_force(spark, craw, iraw):
    credits = [(i + 1, s, a, d, due) for i, (s, a, d, due) in enumerate(craw)]
    cdf = spark.createDataFrame(credits, "credit_id bigint, seller_id bigint, amount decimal(18,2), issue_date date, due_date date")
    idf = spark.createDataFrame([(f"i{n}", s, p, t) for n, (s, p, t) in enumerate(iraw)],
                                "invoice_id string, seller_id bigint, period_start date, total decimal(18,2)")
    got = {r.credit_id: (r.window_end, r.invoice_sum) for r in Q.credit_window_totals(cdf, idf, None).collect()}
    assert got == _brute_window_sums(credits, [(s, p, t) for (s, p, t) in iraw])


lead_rows = st.lists(
    st.tuples(sellers_, st.integers(0, 40 * 24).map(lambda h: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)),
              st.sampled_from(["confirmed", " Confirmed", "pending", None])),
    max_size=25,
)
