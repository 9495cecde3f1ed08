"""Data-quality jobs over a data folder: single rules, the ledger and its reports."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from credence.functions.columns import DEFAULT_AS_OF
from credence.operators import quality as Q
from credence.operators import wallet
from credence.session import RECOMMENDED_CONF, work_dir
from credence.sources.tables import Dataset, export_table, read_table, require_tables


def _t(spark: SparkSession, folder: str):
    return lambda name: read_table(spark, folder, name)


def orphan_seller_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for sellers whose account manager is NULL or unknown."""
    t = _t(spark, folder)
    return Q.public(Q.orphan_seller_manager(t("sellers"), t("account_managers")))


def orphan_seller_senior(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for sellers whose senior account manager is NULL or unknown."""
    t = _t(spark, folder)
    return Q.public(Q.orphan_seller_senior(t("sellers"), t("senior_account_managers")))


def orphan_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for credits whose seller is NULL or unknown."""
    t = _t(spark, folder)
    return Q.public(Q.orphan_credits(t("credits"), t("sellers")))


def orphan_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for invoices whose seller is NULL or unknown."""
    t = _t(spark, folder)
    return Q.public(Q.orphan_invoices(t("invoices"), t("sellers")))


def orphan_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for leads whose seller is NULL or unknown."""
    t = _t(spark, folder)
    return Q.public(Q.orphan_leads(t("leads"), t("sellers")))


def orphan_wallet(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for wallet transactions whose seller is NULL or unknown."""
    t = _t(spark, folder)
    return Q.public(Q.orphan_wallet(t("wallet_transactions"), t("sellers")))


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One settled total per invoice: the stated total, NULL as zero."""
    t = _t(spark, folder)
    return Q.invoice_totals(t("invoices"), t("invoice_items"))


def credit_limit_exceeded(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for sellers whose lifetime credit exceeds their credit limit."""
    t = _t(spark, folder)
    return Q.public(Q.credit_limit_exceeded(t("sellers"), t("credits")))


def invoice_arithmetic_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for invoices whose total disagrees with sales minus fees, credits due and the carried balance."""
    t = _t(spark, folder)
    return Q.public(Q.invoice_arithmetic_errors(t("invoices"), t("invoice_items")))


def lead_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for leads created before their seller signed up."""
    t = _t(spark, folder)
    return Q.public(Q.lead_before_signup(t("leads"), t("sellers")))


def credit_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for credits issued before their seller signed up."""
    t = _t(spark, folder)
    return Q.public(Q.credit_before_signup(t("credits"), t("sellers")))


def due_before_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for credits due before they were issued."""
    t = _t(spark, folder)
    return Q.public(Q.due_before_issue(t("credits")))


def wallet_invoice_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for sellers whose wallet movements disagree with their invoice totals beyond tolerance."""
    t = _t(spark, folder)
    return Q.public(Q.wallet_invoice_reconciliation(t("wallet_transactions"), t("invoices"), t("invoice_items")))


def payout_gap_periods(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Since when, and for how many weeks, each seller's payouts have disagreed with its invoices."""
    t = _t(spark, folder)
    return wallet.payout_gap_periods(t("wallet_transactions"), t("invoices"), t("invoice_items"), as_of)


def credit_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for credits outside the exact 1st-99th percentile of amounts."""
    return Q.public(Q.credit_amount_outliers(read_table(spark, folder, "credits")))


def credit_amount_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for credit amount outliers with sketch-based percentile fences, for very large tables."""
    return Q.public(Q.credit_amount_outliers_approx(read_table(spark, folder, "credits")))


def active_credit_without_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for sellers holding an active credit but no leads at all."""
    t = _t(spark, folder)
    return Q.public(Q.active_credit_without_leads(t("sellers"), t("credits"), t("leads")))


def fee_ratio_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for invoices whose fees are below 5% or above 40% of sales."""
    return Q.public(Q.fee_ratio_outliers(read_table(spark, folder, "invoices")))


def conversion_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for sellers with at least ten leads and a confirmation rate below 10% or above 90%."""
    return Q.public(Q.conversion_extremes(read_table(spark, folder, "leads")))


def credit_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per credit: the seller's invoice totals between its issue date and the next credit's issue or its due date."""
    t = _t(spark, folder)
    return Q.credit_window_totals(t("credits"), t("invoices"), t("invoice_items"))


def invoice_item_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose stated total is missing or disagrees with the sum of their line items."""
    t = _t(spark, folder)
    return Q.invoice_item_reconciliation(t("invoices"), t("invoice_items"))


def latest_credit_status(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent recorded status of each credit from its status history."""
    return Q.latest_credit_status(read_table(spark, folder, "credit_histories"))


def credit_status_mismatch(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issue rows for credits whose status disagrees with the one implied by history, repayments and due date."""
    t = _t(spark, folder)
    return Q.public(Q.credit_status_mismatch(t("credits"), t("invoices"), t("invoice_items"), t("credit_histories"), as_of))


def _ledger(spark: SparkSession, folder: str, min_severity: str = "Info", as_of=DEFAULT_AS_OF) -> tuple[Dataset, DataFrame]:
    """The issue ledger of ``folder``, its rules run concurrently and stored under the work folder."""
    tables = Dataset(spark, folder).prefetch()
    filled = require_tables(tables, also_check=Q.OPTIONAL_TABLES)
    return tables, Q.issue_ledger(tables, min_severity, as_of, filled, store_dir=work_dir(spark, "issue_ledger"))


def quality_validation_run(spark: SparkSession, folder: str, min_severity: str = "Info", as_of=DEFAULT_AS_OF) -> DataFrame:
    """All seventeen rules as one issue ledger at or above ``min_severity``.

    The ledger, the scorecard and the issue summary are also written as CSV under the work folder.
    """
    return _validate(spark, folder, work_dir(spark, "quality_validation_run"), min_severity, as_of)[1]


def quality_scorecard(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per entity: rows, issues (unfiltered ledger), clean rows and a quality score."""
    tables, ledger = _ledger(spark, folder, "Info", as_of)
    return Q.quality_scorecard(tables, ledger)


def issue_summary(spark: SparkSession, folder: str, min_severity: str = "Info", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issue counts by entity, issue type and severity at or above ``min_severity``."""
    _, ledger = _ledger(spark, folder, min_severity, as_of)
    return Q.issue_summary(ledger)


def severity_totals(spark: SparkSession, folder: str, min_severity: str = "Info", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Issue counts per severity and overall."""
    _, ledger = _ledger(spark, folder, min_severity, as_of)
    return Q.severity_totals(ledger)


def mismatch_sample(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ten status mismatches with the smallest credit id, for the findings report."""
    t = _t(spark, folder)
    mismatches = Q.credit_status_mismatch(t("credits"), t("invoices"), t("invoice_items"), t("credit_histories"), as_of)
    return Q.mismatch_sample(mismatches)


def seller_issue_profile(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per seller: quality issues touching the seller or its facts, by severity."""
    tables, ledger = _ledger(spark, folder, "Info", as_of)
    return Q.seller_issue_profile(ledger, tables["sellers"])


def _validate(spark: SparkSession, folder: str, out_dir: str, min_severity: str, as_of) -> tuple[dict[str, str], DataFrame]:
    """Run the rules once, write the three outputs, and return their paths and the filtered ledger."""
    tables, full = _ledger(spark, folder, "Info", as_of)
    filtered = full.where(Q.severity_rank("severity") >= Q.SEVERITY_ORDER.index(min_severity))
    outputs = {"issues": Q.public(filtered), "scorecard": Q.quality_scorecard(tables, full), "summary": Q.issue_summary(filtered)}
    paths = {name: os.path.join(out_dir, f"{name}_csv") for name in outputs}
    with ThreadPoolExecutor(len(outputs)) as pool:
        list(pool.map(lambda name: export_table(outputs[name], paths[name]), outputs))
    return paths, Q.public(filtered)


def run_validation(
    spark: SparkSession, folder: str, out_dir: str, min_severity: str = "Info", as_of=DEFAULT_AS_OF
) -> dict[str, str]:
    """The validation job: run the rules once (their rows are stored), then write the
    filtered ledger (CSV with header), the scorecard and the issue summary.

    Returns the output paths.
    """
    return _validate(spark, folder, out_dir, min_severity, as_of)[0]


def main(argv: list[str] | None = None) -> None:
    """Command line: data folder, output folder and minimum severity."""
    import argparse

    parser = argparse.ArgumentParser(description="Run the data-quality rules over a data folder.")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--min-severity", default="Info", choices=list(Q.SEVERITY_ORDER))
    parser.add_argument("--as-of", default=DEFAULT_AS_OF)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config(map=RECOMMENDED_CONF).getOrCreate()
    paths = run_validation(spark, args.data_dir, args.out_dir, args.min_severity, args.as_of)
    for name, path in paths.items():
        print(f"{name}: {path}")


if __name__ == "__main__":
    main()
