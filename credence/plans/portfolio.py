"""Portfolio analysis and seller-health jobs over a data folder.

Each function reads the tables it needs from ``folder`` and returns a lazy
DataFrame; at most a few seller ids (the default health-document request)
are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import DEFAULT_AS_OF
from credence.operators import analytics as A
from credence.operators import lifecycle, market_history, repayment_risk
from credence.session import work_dir
from credence.sources.store import SnapshotStore
from credence.sources.tables import read_table


def _reader(spark: SparkSession, folder: str):
    """A function reading one table of ``folder`` by name."""
    return lambda name: read_table(spark, folder, name)


def approval_rate_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Share of credits in the approved set per seller market; orphan credits form the NULL market."""
    t = _reader(spark, folder)
    return A.approval_rate_by_market(t("credits"), t("sellers"))


def seller_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: lifetime credit over the credit limit, capped at the 95th percentile across sellers."""
    t = _reader(spark, folder)
    return A.seller_utilization(t("sellers"), t("credits"))


def top_account_managers(spark: SparkSession, folder: str) -> DataFrame:
    """The five account managers whose sellers hold the most credit, with mean seller utilization."""
    t = _reader(spark, folder)
    return A.top_account_managers(t("sellers"), t("credits"), t("account_managers"))


def seller_active_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller with a flag telling whether it holds an approved or deposit credit."""
    t = _reader(spark, folder)
    return A.seller_active_credit(t("sellers"), t("credits"))


def lead_conversion_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Lead confirmation rate by seller market and active-credit flag."""
    t = _reader(spark, folder)
    return A.lead_conversion_by_market(t("leads"), t("sellers"), t("credits"))


def top_revenue_per_credit(spark: SparkSession, folder: str) -> DataFrame:
    """The five sellers with the highest confirmed lead value per unit of credit taken."""
    t = _reader(spark, folder)
    return A.top_revenue_per_credit(t("sellers"), t("leads"), t("credits"))


def first_lead_after_credit(spark: SparkSession, folder: str) -> DataFrame:
    """For each approved-set credit, the seller's first confirmed lead at or after the issue date and the days it took."""
    t = _reader(spark, folder)
    return A.first_lead_after_credit(t("credits"), t("leads"), t("sellers"))


def activation_time_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median days from credit issue to first confirmed lead, per seller market."""
    return A.activation_time_by_market(first_lead_after_credit(spark, folder))


def market_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per market: sellers, paid and non-cancelled credits, mean wallet transaction and payment success rate."""
    t = _reader(spark, folder)
    return A.market_dashboard(t("sellers"), t("credits"), t("wallet_transactions"))


def seller_health(spark: SparkSession, folder: str) -> DataFrame:
    """Health metrics, weighted score, trend and risk tier for every seller."""
    t = _reader(spark, folder)
    return A.seller_health(t("sellers"), t("credits"), t("leads"), t("wallet_transactions"))


def default_document_ids(sellers: DataFrame) -> list[int]:
    """Seller 7, id 0 and the three smallest seller ids (a three-row top-k, not a table scan to the driver)."""
    smallest = [r[0] for r in sellers.select("seller_id").where(F.col("seller_id").isNotNull()).orderBy("seller_id").limit(3).collect()]
    return [7, 0, *smallest]


def seller_health_document(
    spark: SparkSession, folder: str, ids: Sequence[int] | None = None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Nested health records for the requested seller ids (by default 7, 0 and the three smallest ids)."""
    t = _reader(spark, folder)
    sellers = t("sellers")
    wanted = list(ids) if ids is not None else default_document_ids(sellers)
    return A.seller_health_document(sellers, t("credits"), t("leads"), t("wallet_transactions"), wanted, as_of)


def manager_portfolio_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per account manager: sellers owned, mean health score, high-risk sellers and total credit."""
    t = _reader(spark, folder)
    return A.manager_portfolio_rollup(t("sellers"), t("credits"), t("leads"), t("wallet_transactions"), t("account_managers"))


def _as_text(df: DataFrame, section: str, key: str, metrics: Sequence[str]) -> DataFrame:
    """Long form (section, item, metric, value) of one analysis."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])
    )
    return df.select(F.lit(section).alias("section"), F.col(key).cast("string").alias("item"), stacked.alias("kv")).select(
        "section", "item", "kv.metric", "kv.value"
    )


def build_portfolio_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis run as one long-form frame: (section, item, metric, value).

    Sections: approval by market, utilization per seller, top managers,
    conversion by market and active-credit flag, top revenue per credit and
    activation time by market.
    """
    t = _reader(spark, folder)
    sellers, credits, leads, managers = t("sellers"), t("credits"), t("leads"), t("account_managers")
    approval = A.approval_rate_by_market(credits, sellers)
    util = A.seller_utilization(sellers, credits)
    top_am = A.top_account_managers(sellers, credits, managers)
    conv = A.lead_conversion_by_market(leads, sellers, credits).withColumn(
        "item", F.concat_ws("|", F.coalesce(F.col("market"), F.lit("NULL")), F.col("has_active_credit").cast("string"))
    )
    revenue = A.top_revenue_per_credit(sellers, leads, credits)
    activation = A.activation_time_by_market(A.first_lead_after_credit(credits, leads, sellers))
    parts = [
        _as_text(approval, "approval_rate_by_market", "market", ["total_credits", "approved_credits", "approval_rate", "approval_pct"]),
        _as_text(util, "seller_utilization", "seller_id", ["credit_limit", "total_credit", "utilization"]),
        _as_text(top_am, "top_account_managers", "am_id", ["rank", "am_name", "total_credit", "avg_utilization", "sellers"]),
        _as_text(conv, "lead_conversion_by_market", "item", ["total_leads", "confirmed_leads", "conversion_rate", "conversion_pct"]),
        _as_text(revenue, "top_revenue_per_credit", "seller_id", ["rank", "seller_name", "total_credit", "lead_value", "revenue_per_credit"]),
        _as_text(activation, "activation_time_by_market", "market", ["avg_days", "median_days", "credit_count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORT_DDL = "section string, item string, metric string, value string"


def write_portfolio_report(spark: SparkSession, folder: str, out_path: str) -> str:
    """Write the report as JSON lines to ``out_path`` and return the path."""
    build_portfolio_report(spark, folder).write.mode("overwrite").json(out_path)
    return out_path


def portfolio_analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis run written as one JSON-lines report under the work folder, returned as stored."""
    import os

    path = write_portfolio_report(spark, folder, os.path.join(work_dir(spark, "portfolio_analysis_report"), "report"))
    return spark.read.schema(REPORT_DDL).json(path)


def seller_wallet_balance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day wallet balance of every seller on each day it had transactions, with an overdraft flag."""
    t = _reader(spark, folder)
    return A.seller_wallet_balance_daily(t("sellers"), t("wallet_transactions"))


def credit_chat_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per credit conversation: messages, participants, first and last message and first agent reply delay."""
    from credence.operators.conversations import credit_chat_activity as activity

    return activity(read_table(spark, folder, "credit_chat"))


def credit_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every status each credit went through and the time it spent there."""
    return lifecycle.credit_status_timeline(read_table(spark, folder, "credit_histories"))


def credit_repayment_aging(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What is repaid, owed and overdue of every granted credit, settled oldest first with the repayments on invoices."""
    t = _reader(spark, folder)
    return lifecycle.credit_repayment_aging(t("credits"), t("invoices"), t("exchange_rates"), as_of)


def late_repayment_model(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The risk of late repayment for every open credit, learned from the credits that were due before."""
    t = _reader(spark, folder)
    return repayment_risk.open_credit_risk(
        t("credits"), t("sellers"), t("leads"), t("invoices"), t("wallet_transactions"), t("exchange_rates"), as_of
    )


def repayment_curves(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The share of credit repaid after each month, per market and month of issue."""
    t = _reader(spark, folder)
    return lifecycle.repayment_curves(t("credits"), t("sellers"), t("credit_histories"), t("exchange_rates"), as_of)


def credit_lead_uplift(spark: SparkSession, folder: str, days: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Confirmed leads in the ``days`` before and after each granted credit, per market."""
    t = _reader(spark, folder)
    return lifecycle.credit_lead_uplift(t("credits"), t("leads"), t("sellers"), days, as_of)


def market_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """The daily activity of every market, written as a table for dashboards and returned as stored."""
    tables = {name: read_table(spark, folder, name) for name in (*market_history.FACT_DAYS, "sellers", "exchange_rates")}
    return market_history.refresh_market_history(SnapshotStore(spark, work_dir(spark, "market_daily_history")), tables)
