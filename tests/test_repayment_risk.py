"""Late repayment: outcomes by hand, and a model held against credits issued after those it learned from."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from credence.operators import repayment_risk as R
from credence.sources.tables import read_table
from tests.conftest import data_root

TABLES = ("credits", "sellers", "leads", "invoices", "wallet_transactions", "exchange_rates")


@pytest.fixture(scope="module")
def tables(spark):
    return lambda folder: [read_table(spark, str(data_root() / folder), name) for name in TABLES]


def test_outcomes_by_hand(spark, tables):
    credits, sellers, leads, invoices, wallet, rates = (t.limit(0) for t in tables("sf0.001"))
    day = lambda month, n=1: dt.date(2025, month, n)
    rows = [(1, 5, 100, day(1), day(3), "paid"), (2, 5, 50, day(1), day(3), " Approved"), (3, 5, 10, day(2), day(6), "deposit"), (4, 5, 900, day(1), day(2), "new"),
            (5, None, 10, day(1), day(2), "paid"), (6, 5, None, None, None, "approved")]
    credits = spark.createDataFrame([(*r[:2], r[2] and Decimal(r[2]), *r[3:], None) for r in rows], credits.schema)
    paid = [(day(2), 100), (day(3, 2), 55), (day(6), 5), (day(7), 999)]
    invoices = spark.createDataFrame([(5, d, Decimal(x)) for d, x in paid], "seller_id long, period_end date, credits_due decimal(18,2)").selectExpr(
        "*", "cast(null as decimal(18,2)) as sales_amount", "cast(null as string) as currency")
    found = {r.credit_id: r for r in R.credit_outcomes(credits, sellers, leads, invoices, wallet, rates).collect()}
    assert {i: r.late for i, r in found.items()} == {1: False, 2: True, 3: False, 5: None, 6: None}
    # On the issue of credit 3: 150 granted and nothing repaid before that day.
    assert found[3].owed == pytest.approx(math.log1p(160))
    risks = R.open_credit_risk(credits, sellers, leads, invoices, wallet, rates, day(6, 2)).collect()
    assert {(r.credit_id, r.overdue) for r in risks} == {(2, True), (3, False), (6, False)}
    assert all(0 <= r.late_risk <= 1 for r in risks)
    assert R.open_credit_risk(credits, sellers, leads, invoices, wallet, rates, dt.date(2020, 1, 1)).where("late_risk is not null").count() == 0


def test_recent_business_is_summed_over_its_days(spark, tables):
    """Leads and sales of the 90 days before the issue count, in any currency; days are not grouped a second time for it."""
    credits, sellers, leads, invoices, wallet, rates = (t.limit(0) for t in tables("sf0.001"))
    issued = dt.date(2025, 6, 30)
    ago = lambda days: issued - dt.timedelta(days)
    credits = spark.createDataFrame([(1, 5, Decimal(10), issued, None, "paid", None)], credits.schema)
    leads = spark.createDataFrame([(5, ago(d), "confirmed") for d in (0, 1, 1, 90, 91)], "seller_id long, created_at date, status string")
    invoices = spark.createDataFrame([(5, ago(d), Decimal(d + 1), c) for d in (0, 1, 90, 91) for c in ("USD", None)], "seller_id long, period_end date, sales_amount decimal(18,2), currency string")
    outcomes = R.credit_outcomes(credits, sellers, leads, invoices.selectExpr("*", "sales_amount as credits_due"), wallet, rates)
    found = outcomes.first()
    assert [found.recent_leads, found.recent_sales, found.recent_repaid] == pytest.approx([math.log1p(x) for x in (3, 186, 186)])
    days = R.seller_days(credits, leads, invoices.selectExpr("*", "sales_amount as credits_due"), wallet, rates)
    assert days._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [seller_id") == 3


def test_risk_of_later_credits(tables):
    """Learned from credits due before July 2025; those issued later are told apart and the risks beat the base rate."""
    day = dt.date(2025, 7, 1)
    outcomes = R.credit_outcomes(*tables("sf0.1")).checkpoint()
    later = R.late_repayment_risk(outcomes.where((F.col("issue_date") >= day) & F.col("late").isNotNull() & (F.col("due_date") < dt.date(2026, 1, 1))), R.learn_late_repayment(outcomes, day))
    later = later.withColumn("late", F.col("late").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="late_risk", labelCol="late").evaluate(later) > 0.75
    base = outcomes.where(F.col("due_date") < day).agg(F.avg(F.col("late").cast("double"))).first()[0]
    error, guess = later.agg(F.avg(F.pow(F.col("late") - F.col("late_risk"), 2)), F.avg(F.pow(F.col("late") - base, 2))).first()
    assert error < 0.85 * guess


def test_every_open_credit_has_one_risk(tables):
    for folder in ("sf0.01", "odd"):
        inputs = tables(folder)
        risks = R.open_credit_risk(*inputs)
        assert risks.where("late_risk is null or late_risk < 0 or late_risk > 1").isEmpty()
        assert risks.count() >= inputs[0].where("lower(trim(status)) in ('approved', 'deposit')").count()
