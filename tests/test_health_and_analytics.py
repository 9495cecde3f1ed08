"""Hand cases for the health score, risk tiers and the portfolio analyses."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from credence.plans import portfolio


def _tiny(spark):
    """A made-up portfolio: seller 1 active, seller 2 idle, seller 3 with a zero limit."""
    sellers = spark.createDataFrame(
        [
            (1, "One", " gcc", dt.date(2024, 1, 1), Decimal("1000.00"), 10),
            (2, "Two", "AFRQ", dt.date(2024, 1, 1), Decimal("1500.00"), 10),
            (3, "Three", None, dt.date(2024, 1, 1), Decimal("0.00"), None),
        ],
        "seller_id bigint, seller_name string, market string, signup_date date, credit_limit decimal(18,2), am_id bigint",
    )
    credits = spark.createDataFrame(
        [
            (10, 1, Decimal("500.00"), dt.date(2024, 2, 1), "Paid"),
            (11, 1, Decimal("200.00"), dt.date(2024, 3, 1), "\tapproved "),
            (12, 1, Decimal("100.00"), dt.date(2024, 3, 1), "cancelled"),
            (13, 3, Decimal("50.00"), dt.date(2024, 3, 1), None),
            (14, 99, Decimal("70.00"), dt.date(2024, 3, 1), "deposit"),
        ],
        "credit_id bigint, seller_id bigint, amount decimal(18,2), issue_date date, status string",
    )
    leads = spark.createDataFrame(
        [
            (100, 1, dt.datetime(2024, 2, 1, 0, 0), Decimal("30.00"), "confirmed"),
            (101, 1, dt.datetime(2024, 2, 5, 9, 0), Decimal("40.00"), "CONFIRMED"),
            (102, 1, dt.datetime(2024, 3, 2, 9, 0), Decimal("40.00"), "pending"),
            (103, 1, dt.datetime(2024, 3, 2, 9, 0), Decimal("10.00"), "confirmed"),
            (104, 1, dt.datetime(2024, 3, 2, 9, 0), Decimal("10.00"), "confirmed"),
        ],
        "lead_id bigint, seller_id bigint, created_at timestamp_ntz, amount decimal(18,2), status string",
    )
    wallet = spark.createDataFrame(
        [("w1", 1, Decimal("100.00")), ("w2", 1, Decimal("-40.00")), ("w3", 2, None)],
        "transaction_id string, seller_id bigint, amount decimal(18,2)",
    )
    return sellers, credits, leads, wallet


def test_document_filter_reaches_the_parquet_scans(spark):
    from tests.conftest import data_root

    folder = str(data_root() / "sf0.001")
    plan = portfolio.seller_health_document(spark, folder, ids=[7, 1])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [IsNotNull(seller_id), In(seller_id") >= 3 or plan.count("In(seller_id, [1,7])") >= 3


def test_reply_minutes_do_not_depend_on_the_session_zone(spark):
    from credence.operators.conversations import credit_chat_activity

    # A made-up conversation spanning a daylight-saving change in some zones.
    chat = spark.createDataFrame(
        [
            (1, 5, "seller", dt.datetime(2024, 3, 9, 12, 0, 0), "hello"),
            (1, 5, "seller", dt.datetime(2024, 3, 9, 12, 0, 0), "hello"),
            (1, 9000000000001, " Agent", dt.datetime(2024, 3, 11, 12, 0, 59), "hi"),
            (1, 9000000000001, "agent", dt.datetime(2024, 3, 8, 12, 0, 0), "earlier"),
            (2, 0, "system", dt.datetime(2024, 3, 8, 12, 0, 0), "auto"),
        ],
        "credit_id bigint, user_id bigint, role string, message_time timestamp_ntz, message string",
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = {r.credit_id: r for r in credit_chat_activity(chat).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows[1].first_reply_minutes == 2880 and rows[1].messages == 3 and rows[1].participants == 2
    assert rows[2].first_reply_minutes is None


def test_portfolio_report_holds_each_analysis(spark):
    from tests.conftest import data_root

    folder = str(data_root() / "sf0.001")
    report = portfolio.portfolio_analysis_report(spark, folder)
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {
        "approval_rate_by_market", "seller_utilization", "top_account_managers",
        "lead_conversion_by_market", "top_revenue_per_credit", "activation_time_by_market",
    }
    approval = {(r.item, r.metric): r.value for r in report.where("section = 'approval_rate_by_market'").collect()}
    for row in portfolio.approval_rate_by_market(spark, folder).collect():
        assert approval[(row.market, "total_credits")] == str(row.total_credits)
        assert approval[(row.market, "approval_pct")] == row.approval_pct
    assert report.where("section = 'seller_utilization' AND metric = 'utilization'").count() == \
        spark.read.parquet(folder + "/sellers.parquet").count()
