"""Data-quality rules, the issue ledger and its summaries.

Each rule returns issue rows ``(entity, issue, id, severity, detail)`` plus
the ``seller_id`` the flagged row belongs to, which the per-seller profile
uses and the published ledger drops.  Rules that look at one row at a time are
``RowRule`` values: a validation run applies all rules of a table in one pass over it.
It stores the ledger once and derives the scorecard and summaries from the stored result.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import (
    ACTIVE_STATUSES,
    DEFAULT_AS_OF,
    SEVERITY_ORDER,
    col_,
    int_div,
    norm_lower,
    severity_rank,
    text_or_null,
    ts_literal,
)
from credence.operators.ordering import exact_percentiles
from credence.operators.temporal import prefix_sums_before
from credence.sources.conform import first_present
from credence.sources.tables import non_empty_tables

ISSUE_COLUMNS = ["entity", "issue", "id", "severity", "detail"]
LEDGER_COLUMNS = ISSUE_COLUMNS + ["seller_id"]
LEDGER_SCHEMA = "entity string, issue string, id string, severity string, detail string, seller_id bigint"
MONEY_SUM = "decimal(28,2)"

# Column name candidates used by the checks, first present wins (exports rename these columns).
INVOICE_TOTAL_ALIASES = ("invoice_total", "total", "amount_total", "grand_total", "invoice_amount", "total_amount")
ITEM_AMOUNT_ALIASES = ("line_total", "total", "amount", "net_amount", "subtotal", "price_total")
SALES_ALIASES = ("sales_amount", "amount_sales", "sales")
FEES_ALIASES = ("fees", "fee", "total_fees")
CREDITS_DUE_ALIASES = ("credits_due", "credit_due", "credits")
CARRIED_BALANCE_ALIASES = ("from_balance", "prev_balance", "carryover")
WALLET_AMOUNT_ALIASES = ("amount", "value", "delta", "transaction_amount")
HISTORY_TIME_ALIASES = ("changed_at", "created_at", "event_time", "timestamp")


def _issues(df: DataFrame, entity: str, issue: str, id_col: str, severity: str, detail, seller_col: str) -> DataFrame:
    return df.select(
        F.expr(f"'{entity}' AS entity"),
        F.expr(f"'{issue}' AS issue"),
        F.expr(f"CAST(`{id_col}` AS STRING) AS id"),
        F.expr(f"'{severity}' AS severity"),
        col_(detail).cast("string").alias("detail"),
        F.expr(f"CAST(`{seller_col}` AS BIGINT) AS seller_id"),
    )


def empty_issues(spark) -> DataFrame:
    """An empty issue frame, for rules that are skipped."""
    return spark.createDataFrame([], LEDGER_SCHEMA)


@dataclass(frozen=True)
class RowRule:
    """A rule that a row breaks or keeps by its own values."""

    issue: str
    severity: str
    broken: Column
    detail: Column


def broken_rules(rows: DataFrame, entity: str, id_col: str, rules: list[RowRule], seller_col: str = "seller_id") -> DataFrame:
    """An issue row for every rule that a row breaks, from one pass over ``rows``."""
    if len(rules) == 1:
        [rule] = rules
        return _issues(rows.where(rule.broken), entity, rule.issue, id_col, rule.severity, rule.detail, seller_col)
    found = [
        F.when(r.broken, F.struct(F.lit(r.issue).alias("issue"), F.lit(r.severity).alias("severity"), r.detail.cast("string").alias("detail")))
        for r in rules
    ]
    listed = rows.select(F.col(id_col).cast("string").alias("id"), F.col(seller_col).cast("long").alias("seller_id"), F.array_compact(F.array(*found)).alias("broken"))
    each = listed.select("id", "seller_id", F.explode("broken").alias("rule"))
    return each.select(F.lit(entity).alias("entity"), "rule.issue", "id", "rule.severity", "rule.detail", "seller_id")


def public(issues: DataFrame) -> DataFrame:
    """The five published issue columns."""
    return issues.select(*ISSUE_COLUMNS)


# --------------------------------------------------------------------------
# Referential rules
# --------------------------------------------------------------------------

def _with_parent(child: DataFrame, parent: DataFrame, key: str, known: str, *columns: str) -> DataFrame:
    """Child rows with ``known`` (NULL for a NULL or unknown key) and ``columns`` of the parent."""
    one = parent.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(known), *[F.min(c).alias(c) for c in columns])
    return child.join(one, key, "left")


def _unknown(issue: str, severity: str, key: str, known: str, parent: str) -> RowRule:
    return RowRule(issue, severity, F.col(known).isNull(), F.concat(F.lit(f"{key} "), text_or_null(key), F.lit(f" not found in {parent}")))


def manager_rule() -> RowRule:
    return _unknown("invalid_am_id", "Warning", "am_id", "_manager", "account_managers")


def senior_rule() -> RowRule:
    return _unknown("invalid_sam_id", "Warning", "sam_id", "_senior", "senior_account_managers")


def seller_rule(severity: str) -> RowRule:
    return _unknown("invalid_seller_id", severity, "seller_id", "_seller", "sellers")


def orphan_seller_manager(sellers: DataFrame, managers: DataFrame) -> DataFrame:
    """Sellers whose account manager is NULL or unknown (skipped when there are no managers)."""
    if managers.isEmpty():
        return empty_issues(sellers.sparkSession)
    return broken_rules(_with_parent(sellers, managers, "am_id", "_manager"), "sellers", "seller_id", [manager_rule()])


def orphan_seller_senior(sellers: DataFrame, seniors: DataFrame) -> DataFrame:
    """Sellers whose senior account manager is NULL or unknown (skipped when there are no seniors)."""
    if seniors.isEmpty():
        return empty_issues(sellers.sparkSession)
    return broken_rules(_with_parent(sellers, seniors, "sam_id", "_senior"), "sellers", "seller_id", [senior_rule()])


def orphan_credits(credits: DataFrame, sellers: DataFrame) -> DataFrame:
    """Credits whose seller is NULL or unknown (Critical)."""
    return broken_rules(_with_parent(credits, sellers, "seller_id", "_seller"), "credits", "credit_id", [seller_rule("Critical")])


def orphan_invoices(invoices: DataFrame, sellers: DataFrame) -> DataFrame:
    """Invoices whose seller is NULL or unknown (Critical)."""
    return broken_rules(_with_parent(invoices, sellers, "seller_id", "_seller"), "invoices", "invoice_id", [seller_rule("Critical")])


def orphan_leads(leads: DataFrame, sellers: DataFrame) -> DataFrame:
    """Leads whose seller is NULL or unknown (Critical)."""
    return broken_rules(_with_parent(leads, sellers, "seller_id", "_seller"), "leads", "lead_id", [seller_rule("Critical")])


def orphan_wallet(wallet: DataFrame, sellers: DataFrame) -> DataFrame:
    """Wallet transactions whose seller is NULL or unknown (Warning)."""
    return broken_rules(_with_parent(wallet, sellers, "seller_id", "_seller"), "wallet", "transaction_id", [seller_rule("Warning")])


# --------------------------------------------------------------------------
# Invoice totals and arithmetic
# --------------------------------------------------------------------------

def with_invoice_total(invoices: DataFrame, items: DataFrame | None) -> DataFrame:
    """Invoice rows with ``invoice_total`` added: the stated total (NULL as 0); without a
    total column, the sum of the invoice's items (0 if none); with neither source, NULL."""
    total_col = first_present(invoices.columns, INVOICE_TOTAL_ALIASES)
    if total_col:
        return invoices.withColumn("invoice_total", F.coalesce(F.col(total_col), F.lit(0)).cast(MONEY_SUM))
    amount_col = first_present(items.columns, ITEM_AMOUNT_ALIASES) if items is not None else None
    if amount_col is None:
        return invoices.withColumn("invoice_total", F.lit(None).cast(MONEY_SUM))
    sums = items.groupBy("invoice_id").agg(F.sum(F.col(amount_col).try_cast(MONEY_SUM)).alias("_items"))
    return invoices.join(sums, "invoice_id", "left").withColumn(
        "invoice_total", F.coalesce(F.col("_items"), F.lit(0)).cast(MONEY_SUM)
    ).drop("_items")


def invoice_totals(invoices: DataFrame, items: DataFrame | None) -> DataFrame:
    """One settled total per invoice. Columns: invoice_id, seller_id, period_start, invoice_total."""
    return with_invoice_total(invoices, items).select("invoice_id", "seller_id", "period_start", "invoice_total")


def arithmetic_rule(columns: list[str]) -> RowRule | None:
    """The total (column ``invoice_total``) differs from sales - fees - credits_due - |from_balance|, where a NULL term
    makes the expected total 0; None if one of these columns is absent."""
    names = [first_present(columns, aliases) for aliases in (SALES_ALIASES, FEES_ALIASES, CREDITS_DUE_ALIASES, CARRIED_BALANCE_ALIASES)]
    if None in names:
        return None
    sales, fees, due, carried = (F.col(c).try_cast("decimal(18,2)") for c in names)
    expected = F.coalesce(sales - fees - due - F.abs(carried), F.lit(0)).cast("decimal(22,2)")
    return RowRule("arithmetic_error", "Critical", F.round(F.col("invoice_total") - expected, 2) != 0,
                   F.concat(F.lit("total "), F.col("invoice_total").cast("string"), F.lit(" expected "), expected.cast("string")))


def fee_ratio_rule(low: float = 0.05, high: float = 0.40) -> RowRule:
    """Fees are below ``low`` or above ``high`` of sales; zero sales never flag."""
    ratio = F.try_divide("fees", "sales_amount")
    broken = (ratio < F.lit(str(low)).cast("decimal(10,4)")) | (ratio > F.lit(str(high)).cast("decimal(10,4)"))
    return RowRule("fee_ratio_outlier", "Info", broken,
                   F.concat(F.lit("fees "), F.col("fees").cast("string"), F.lit(" of sales "), F.col("sales_amount").cast("string")))


def invoice_arithmetic_errors(invoices: DataFrame, items: DataFrame | None) -> DataFrame:
    """Invoices whose settled total differs from sales - fees - credits_due - |from_balance|.

    expected is 0 when any term is NULL; an invoice without a derivable total is skipped.
    """
    rule = arithmetic_rule(invoices.columns)
    if rule is None:
        return empty_issues(invoices.sparkSession)
    return broken_rules(with_invoice_total(invoices, items), "invoices", "invoice_id", [rule])


def fee_ratio_outliers(invoices: DataFrame, low: float = 0.05, high: float = 0.40) -> DataFrame:
    """Invoices whose fees are below ``low`` or above ``high`` of sales; zero sales never flag."""
    return broken_rules(invoices, "invoices", "invoice_id", [fee_ratio_rule(low, high)])


# --------------------------------------------------------------------------
# Seller-level rules
# --------------------------------------------------------------------------

def _credit_figures(credits: DataFrame) -> DataFrame:
    active = F.count_if(norm_lower("status").isin(*ACTIVE_STATUSES))
    return credits.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.sum("amount").alias("_total"), active.alias("_active"))


def _lead_figures(leads: DataFrame) -> DataFrame:
    confirmed = F.count_if(norm_lower("status") == "confirmed")
    return leads.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.count("*").alias("_n"), confirmed.alias("_k"))


def limit_rule() -> RowRule:
    return RowRule("credit_limit_exceeded", "Critical", F.col("_total") > F.col("credit_limit"),
                   F.concat(F.lit("credit "), F.col("_total").cast("string"), F.lit(" over limit "), F.col("credit_limit").cast("string")))


def no_leads_rule() -> RowRule:
    return RowRule("active_credit_no_leads", "Warning", F.col("_seller").isNotNull() & (F.col("_active") > 0) & F.col("_n").isNull(),
                   F.lit("active credit but no leads"))


def conversion_rule(min_leads: int = 10, low: float = 0.10, high: float = 0.90) -> RowRule:
    lo, hi = F.lit(str(low)).cast("decimal(10,4)"), F.lit(str(high)).cast("decimal(10,4)")
    n, k = F.col("_n").cast("decimal(20,0)"), F.col("_k").cast("decimal(20,0)")
    return RowRule("conversion_extreme", "Info", (F.col("_n") >= min_leads) & ((k < lo * n) | (k > hi * n)),
                   F.concat(F.col("_k").cast("string"), F.lit(" of "), F.col("_n").cast("string"), F.lit(" leads confirmed")))


def seller_figure_issues(sellers: DataFrame, credits: DataFrame, leads: DataFrame) -> DataFrame:
    """The three rules on a seller's credits and leads together: limit exceeded, active credit without leads, extreme conversion."""
    known = sellers.where(F.col("seller_id").isNotNull()).select("seller_id", "credit_limit", F.lit(1).alias("_seller"))
    figures = known.join(_credit_figures(credits), "seller_id", "left").join(_lead_figures(leads), "seller_id", "full")
    return broken_rules(figures, "sellers", "seller_id", [limit_rule(), no_leads_rule(), conversion_rule()])


def credit_limit_exceeded(sellers: DataFrame, credits: DataFrame) -> DataFrame:
    """Sellers whose lifetime credit of every status is strictly above their limit."""
    return broken_rules(sellers.join(_credit_figures(credits), "seller_id"), "sellers", "seller_id", [limit_rule()])


def active_credit_without_leads(sellers: DataFrame, credits: DataFrame, leads: DataFrame) -> DataFrame:
    """Sellers with an approved or deposit credit and no leads of any status."""
    figures = sellers.withColumn("_seller", F.lit(1)).join(_credit_figures(credits), "seller_id").join(_lead_figures(leads), "seller_id", "left")
    return broken_rules(figures, "sellers", "seller_id", [no_leads_rule()])


def conversion_extremes(leads: DataFrame, min_leads: int = 10, low: float = 0.10, high: float = 0.90) -> DataFrame:
    """Seller ids with at least ``min_leads`` leads and a confirmation rate below ``low`` or above ``high``."""
    return broken_rules(_lead_figures(leads), "sellers", "seller_id", [conversion_rule(min_leads, low, high)])


# --------------------------------------------------------------------------
# Date rules
# --------------------------------------------------------------------------

def lead_signup_rule() -> RowRule:
    return RowRule("lead_before_signup", "Warning", F.col("created_at") < F.col("signup_date").cast("timestamp_ntz"),
                   F.concat(F.lit("created "), F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"), F.lit(" before signup "), F.col("signup_date").cast("string")))


def credit_signup_rule() -> RowRule:
    return RowRule("credit_before_signup", "Warning", F.col("issue_date") < F.col("signup_date"),
                   F.concat(F.lit("issued "), F.col("issue_date").cast("string"), F.lit(" before signup "), F.col("signup_date").cast("string")))


def due_date_rule() -> RowRule:
    return RowRule("due_before_issue", "Warning", F.col("due_date") < F.col("issue_date"),
                   F.concat(F.lit("due "), F.col("due_date").cast("string"), F.lit(" before issue "), F.col("issue_date").cast("string")))


def lead_before_signup(leads: DataFrame, sellers: DataFrame) -> DataFrame:
    """Leads created before their (known) seller's signup day."""
    return broken_rules(_with_parent(leads, sellers, "seller_id", "_seller", "signup_date"), "leads", "lead_id", [lead_signup_rule()])


def credit_before_signup(credits: DataFrame, sellers: DataFrame) -> DataFrame:
    """Credits issued before their (known) seller's signup day."""
    return broken_rules(_with_parent(credits, sellers, "seller_id", "_seller", "signup_date"), "credits", "credit_id", [credit_signup_rule()])


def due_before_issue(credits: DataFrame) -> DataFrame:
    """Credits due before they were issued, unknown sellers included."""
    return broken_rules(credits, "credits", "credit_id", [due_date_rule()])


# --------------------------------------------------------------------------
# Reconciliation and outliers
# --------------------------------------------------------------------------

def wallet_invoice_reconciliation(
    wallet: DataFrame,
    invoices: DataFrame,
    items: DataFrame | None,
    abs_tolerance: float = 0.01,
    rel_tolerance: float = 0.005,
    absolute_base: bool = False,
) -> DataFrame:
    """Sellers whose wallet sum and invoice total sum differ beyond both tolerances.

    The relative test divides by the signed invoice sum, so a zero or
    negative invoice sum never flags; ``absolute_base`` compares against its
    magnitude instead.
    """
    amount = first_present(wallet.columns, WALLET_AMOUNT_ALIASES)
    w = wallet.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.sum(amount).alias("_w"))
    v = invoice_totals(invoices, items).where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.sum("invoice_total").alias("_v")
    )
    both = w.join(v, "seller_id", "full_outer").select(
        "seller_id",
        F.coalesce(F.col("_w"), F.lit(0)).cast("decimal(30,2)").alias("_w"),
        F.coalesce(F.col("_v"), F.lit(0)).cast("decimal(30,2)").alias("_v"),
    )
    d = F.bround(F.col("_w") - F.col("_v"), 2)
    base = F.abs(F.col("_v")) if absolute_base else F.col("_v")
    rel = F.lit(str(rel_tolerance)).cast("decimal(10,6)")
    flag = (F.abs(F.col("_d")) > F.lit(str(abs_tolerance)).cast("decimal(10,6)")) & (base > 0) & (F.abs(F.col("_d")) > rel * base)
    rows = both.withColumn("_d", d).where(flag)
    return _issues(rows, "wallet", "wallet_invoice_mismatch", "seller_id", "Warning",
                   F.concat(F.lit("wallet "), F.col("_w").cast("string"), F.lit(" invoices "), F.col("_v").cast("string"),
                            F.lit(" difference "), F.col("_d").cast("string")),
                   "seller_id")


def amount_outlier_rule(fences: DataFrame) -> RowRule:
    """The amount lies strictly outside ``fences``, one row with _lo and _hi."""
    amount, bounds = F.col("amount").cast("double"), fences.select(F.struct("_lo", "_hi")).scalar()
    return RowRule("amount_outlier", "Info", (amount < bounds.getField("_lo")) | (amount > bounds.getField("_hi")),
                   F.concat(F.lit("amount "), F.col("amount").cast("string"), F.lit(" outside the percentile fences")))


def _exact_fences(credits: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    return exact_percentiles(credits, "amount", [low, high]).select(F.col("p0").alias("_lo"), F.col("p1").alias("_hi"))


def credit_amount_outliers(credits: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Credits whose amount lies strictly outside the exact interpolated [low, high] percentiles."""
    return broken_rules(credits, "credits", "credit_id", [amount_outlier_rule(_exact_fences(credits, low, high))])


def credit_amount_outliers_approx(credits: DataFrame, low: float = 0.01, high: float = 0.99, accuracy: int = 100000) -> DataFrame:
    """As ``credit_amount_outliers`` with sketch-based fences for very large credit tables.

    ``percentile_approx`` keeps a bounded summary per task; with the default
    accuracy the rank error is at most n / 100000, well inside a 0.001 band
    around each fence.  A fence lies between two neighbouring amounts, as an
    exact percentile does, so an amount is never its own fence unless it repeats.
    """
    amounts = credits.where(F.col("amount").isNotNull()).select(F.col("amount").cast("double").alias("a"))
    n = max(amounts.count(), 1)
    places = [p * (n - 1) for p in (low, high)]
    ranks = [min(int(place) + k, n - 1) for place in places for k in (0, 1)]
    near = amounts.agg(F.percentile_approx("a", [(rank + 0.5) / n for rank in ranks], accuracy).alias("v"))
    between = lambda i: F.col("v")[2 * i] + (F.col("v")[2 * i + 1] - F.col("v")[2 * i]) * F.lit(places[i] % 1)
    fences = near.select(between(0).alias("_lo"), between(1).alias("_hi"))
    return broken_rules(credits, "credits", "credit_id", [amount_outlier_rule(fences)])


# --------------------------------------------------------------------------
# Credit windows, status history and status mismatch
# --------------------------------------------------------------------------

def credit_window_totals(credits: DataFrame, invoices: DataFrame, items: DataFrame | None) -> DataFrame:
    """Per credit: the seller's invoice totals from its issue date up to the earlier of the
    next credit's issue date and its own due date.

    A seller's credits are ordered by issue_date (NULL last), then credit_id.
    Same-day credits give the lower id an empty window; a NULL bound is open.
    Window sums come from per-seller prefix sums over per-day invoice totals
    (``credence.operators.temporal``), so no credit is paired with each
    invoice of its seller.
    """
    c = credits.where(F.col("seller_id").isNotNull()).select("credit_id", "seller_id", "amount", "issue_date", "due_date")
    # The next distinct issue day of the seller, for the last credit of each day.
    days = c.where(F.col("issue_date").isNotNull()).groupBy("seller_id", "issue_date").agg(F.max("credit_id").alias("_last_id"))
    days = days.withColumn("_next_day", F.lead("issue_date").over(Window.partitionBy("seller_id").orderBy("issue_date")))
    c = c.join(days, ["seller_id", "issue_date"], "left")
    next_issue = F.when(F.col("issue_date").isNull(), F.lit(None).cast("date")).when(
        F.col("credit_id") < F.col("_last_id"), F.col("issue_date")
    ).otherwise(F.col("_next_day"))
    c = c.withColumn("next_issue", next_issue).withColumn(
        "window_end",
        F.when(F.col("next_issue").isNull(), F.col("due_date"))
        .when(F.col("due_date").isNull(), F.col("next_issue"))
        .otherwise(F.least("next_issue", "due_date")),
    )
    totals = invoice_totals(invoices, items).where(F.col("seller_id").isNotNull() & F.col("period_start").isNotNull())
    events = totals.select("seller_id", F.col("period_start").alias("day"), F.col("invoice_total").alias("amt"))
    # An open bound becomes a sentinel day before or after every invoice, so both bounds are
    # answered by the same prefix-sum lookup.
    lower = F.coalesce(F.col("issue_date"), F.lit("0001-01-01").cast("date"))
    upper = F.coalesce(F.col("window_end"), F.lit("9999-12-31").cast("date"))
    c = c.withColumn("_lower", lower).withColumn("_upper", upper)
    probes = c.select("seller_id", F.explode(F.array("_lower", "_upper")).alias("day"))
    before = prefix_sums_before(probes, events, "seller_id", "day", "amt")
    start = before.select("seller_id", F.col("day").alias("_lower"), F.col("sum_before").alias("_before_start"))
    end = before.select("seller_id", F.col("day").alias("_upper"), F.col("sum_before").alias("_before_end"))
    out = (
        c.where(F.col("amount").isNotNull())
        .join(start, ["seller_id", "_lower"], "left")
        .join(end, ["seller_id", "_upper"], "left")
    )
    empty = F.col("_upper") <= F.col("_lower")
    window_sum = F.coalesce(F.col("_before_end"), F.lit(0)) - F.coalesce(F.col("_before_start"), F.lit(0))
    invoice_sum = F.when(empty, F.lit(0)).otherwise(window_sum)
    return out.select(
        "credit_id", "seller_id", "amount", "issue_date", "due_date", "window_end",
        invoice_sum.cast(MONEY_SUM).alias("invoice_sum"),
    )


def latest_credit_status(histories: DataFrame) -> DataFrame:
    """Last recorded status per credit; at a shared instant the alphabetically greatest status wins."""
    time_col = first_present(histories.columns, HISTORY_TIME_ALIASES)
    if time_col is None:
        raise ValueError("credit_histories has no event time column")
    h = histories.select("credit_id", norm_lower("status").alias("_s"), F.col(time_col).alias("changed_at")).where(
        F.col("_s").isNotNull() & F.col("changed_at").isNotNull()
    )
    latest = h.groupBy("credit_id").agg(F.max(F.struct("changed_at", "_s")).alias("_m"))
    return latest.select("credit_id", F.col("_m._s").alias("latest_status"), F.col("_m.changed_at").alias("changed_at"))


def expected_credit_status(windows: DataFrame, latest: DataFrame | None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The status implied by history, repayments and due date; first match wins."""
    w = windows
    if latest is not None:
        w = w.join(latest.select("credit_id", "latest_status"), "credit_id", "left")
    else:
        w = w.withColumn("latest_status", F.lit(None).cast("string"))
    expected = (
        F.when(F.col("latest_status").isin("paid", "cancelled"), F.col("latest_status"))
        .when((F.col("due_date").cast("timestamp_ntz") < ts_literal(as_of)) & (F.col("invoice_sum") == 0), "cancelled")
        .when(F.col("invoice_sum") >= F.col("amount"), "paid")
        .when(F.col("invoice_sum") > 0, "approved")
        .otherwise("inreview")
    )
    return w.withColumn("expected_status", expected)


def credit_status_mismatch(
    credits: DataFrame,
    invoices: DataFrame,
    items: DataFrame | None,
    histories: DataFrame | None,
    as_of=DEFAULT_AS_OF,
    use_history: bool = True,
) -> DataFrame:
    """Credits whose recorded status differs from the expected one; NULL status always differs.

    ``use_history=False`` ignores the status history and judges by repayments
    and due date alone.
    """
    windows = credit_window_totals(credits, invoices, items)
    latest = latest_credit_status(histories) if histories is not None and use_history else None
    exp = expected_credit_status(windows, latest, as_of).join(
        credits.select("credit_id", norm_lower("status").alias("_actual")), "credit_id"
    )
    rows = exp.where(~F.col("_actual").eqNullSafe(F.col("expected_status")))
    return _issues(rows, "credits", "status_mismatch", "credit_id", "Warning",
                   F.concat(F.lit("status "), text_or_null("_actual"), F.lit(" expected "), F.col("expected_status"),
                            F.lit(" (window sum "), F.col("invoice_sum").cast("string"), F.lit(", amount "),
                            F.col("amount").cast("string"), F.lit(")")),
                   "seller_id")


# --------------------------------------------------------------------------
# Ledger and summaries
# --------------------------------------------------------------------------

OPTIONAL_TABLES = ("invoice_items", "wallet_transactions", "account_managers", "senior_account_managers", "credit_histories")


def issue_ledger(
    tables: Mapping[str, DataFrame],
    min_severity: str = "Info",
    as_of=DEFAULT_AS_OF,
    filled: set[str] | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """All seventeen rules in one table, kept at or above ``min_severity``, with the owning seller_id.

    ``sellers``, ``credits``, ``leads`` and ``invoices`` are required; a rule
    whose optional table is missing or empty contributes nothing.  ``filled``
    may pass the already known non-empty tables.  All rules on single rows of a
    table share one pass over it.  With ``store_dir`` the
    groups of rules run at once, each as its own job, and store their rows there (a shared
    folder); the ledger returned reads the stored rows, so its consumers do
    not run the rules again.  Without it the ledger is one lazy plan.
    """
    sellers, credits, leads, invoices = (tables[n] for n in ("sellers", "credits", "leads", "invoices"))
    usable = filled if filled is not None else non_empty_tables(tables, OPTIONAL_TABLES)

    def optional(name: str) -> DataFrame | None:
        return tables[name] if name in usable else None

    items, wallet = optional("invoice_items"), optional("wallet_transactions")
    managers, seniors = optional("account_managers"), optional("senior_account_managers")
    histories = optional("credit_histories")

    def of_sellers() -> DataFrame:
        rows, rules = sellers, []
        if managers is not None:
            rows, rules = _with_parent(rows, managers, "am_id", "_manager"), [*rules, manager_rule()]
        if seniors is not None:
            rows, rules = _with_parent(rows, seniors, "sam_id", "_senior"), [*rules, senior_rule()]
        return broken_rules(rows, "sellers", "seller_id", rules) if rules else empty_issues(sellers.sparkSession)

    def of_credits() -> DataFrame:
        rows = _with_parent(credits, sellers, "seller_id", "_seller", "signup_date")
        rules = [seller_rule("Critical"), credit_signup_rule(), due_date_rule(), amount_outlier_rule(_exact_fences(credits))]
        return broken_rules(rows, "credits", "credit_id", rules)

    def of_leads() -> DataFrame:
        rows = _with_parent(leads, sellers, "seller_id", "_seller", "signup_date")
        return broken_rules(rows, "leads", "lead_id", [seller_rule("Critical"), lead_signup_rule()])

    def of_invoices() -> DataFrame:
        rows = _with_parent(with_invoice_total(invoices, items), sellers, "seller_id", "_seller")
        rules = [seller_rule("Critical"), arithmetic_rule(invoices.columns), fee_ratio_rule()]
        return broken_rules(rows, "invoices", "invoice_id", [r for r in rules if r is not None])

    builders = [
        of_sellers, of_credits, of_leads, of_invoices,
        lambda: seller_figure_issues(sellers, credits, leads),
        lambda: credit_status_mismatch(credits, invoices, items, histories, as_of),
    ]
    if wallet is not None:
        builders += [lambda: orphan_wallet(wallet, sellers), lambda: wallet_invoice_reconciliation(wallet, invoices, items)]
    # The groups of rules are independent plans; building them concurrently overlaps their analysis.
    with ThreadPoolExecutor(max_workers=8) as pool:
        parts = list(pool.map(lambda build: build(), builders))
    if store_dir is not None:
        # One job per group of rules, run concurrently, each result stored; the ledger is their union.
        def materialise(indexed):
            i, part = indexed
            path = f"{store_dir.rstrip('/')}/rule-{i:02d}"
            part.write.mode("overwrite").parquet(path)
            return path

        with ThreadPoolExecutor(max_workers=8) as pool:
            paths = list(pool.map(materialise, enumerate(parts)))
        spark = sellers.sparkSession
        parts = [spark.read.schema(LEDGER_SCHEMA).parquet(p) for p in paths]
    ledger = parts[0]
    for p in parts[1:]:
        ledger = ledger.unionByName(p)
    threshold = SEVERITY_ORDER.index(min_severity)
    return ledger.where(severity_rank("severity") >= threshold)


# Entities of the scorecard and the table each counts.
SCORECARD_ENTITIES = (
    ("sellers", "sellers"),
    ("credits", "credits"),
    ("leads", "leads"),
    ("invoices", "invoices"),
    ("invoice_items", "invoice_items"),
    ("account_managers", "account_managers"),
    ("senior_account_managers", "senior_account_managers"),
    ("wallet", "wallet_transactions"),
    ("credit_histories", "credit_histories"),
    ("credit_chat", "credit_chat"),
)


def quality_scorecard(tables: Mapping[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Per entity: rows, issues (from the unfiltered ledger), clean rows and score (2 dp, half to even)."""
    spark = ledger.sparkSession
    counts = None
    for entity, table in SCORECARD_ENTITIES:
        df = tables[table] if table in tables else None
        part = (
            df.agg(F.count(F.lit(1)).alias("total_records")).select(F.lit(entity).alias("entity"), "total_records")
            if df is not None
            else spark.createDataFrame([(entity, 0)], "entity string, total_records bigint")
        )
        counts = part if counts is None else counts.unionByName(part)
    issues = ledger.groupBy("entity").agg(F.count(F.lit(1)).alias("issues"))
    j = counts.join(F.broadcast(issues), "entity", "left").select(
        "entity", "total_records", F.coalesce(F.col("issues"), F.lit(0)).cast("long").alias("issues")
    )
    clean = F.greatest(F.col("total_records") - F.col("issues"), F.lit(0)).cast("long")
    j = j.withColumn("clean_records", clean)
    return j.select(
        "entity",
        F.col("total_records").cast("long"),
        "issues",
        "clean_records",
        F.when(F.col("total_records") > 0, half_even_ratio(F.col("clean_records") * 100, F.col("total_records"), 2))
        .otherwise(F.lit(0.0))
        .alias("quality_score"),
    )


def half_even_ratio(num, den, scale: int):
    """num / den for non-negative whole numbers, rounded half to even to ``scale`` decimals, as DOUBLE."""
    factor = 10 ** scale
    scaled = col_(num).cast("long") * factor
    d = col_(den).cast("long")
    q = int_div(scaled, d)
    r2 = (scaled - q * d) * 2
    up = (r2 > d) | ((r2 == d) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)).cast("double") / F.lit(float(factor))


def issue_summary(ledger: DataFrame) -> DataFrame:
    """Issue counts by entity, issue type and severity."""
    return ledger.groupBy("entity", "issue", "severity").agg(F.count(F.lit(1)).alias("issue_count"))


def severity_totals(ledger: DataFrame) -> DataFrame:
    """Issue counts per severity plus a 'total' row."""
    rolled = ledger.rollup("severity").agg(F.count(F.lit(1)).alias("issue_count"))
    return rolled.select(F.coalesce(F.col("severity"), F.lit("total")).alias("severity"), F.col("issue_count").cast("long"))


def mismatch_sample(mismatches: DataFrame, k: int = 10) -> DataFrame:
    """The k status mismatches with the smallest numeric credit id."""
    return public(mismatches).orderBy(F.col("id").cast("long").asc_nulls_last(), "id").limit(k)


def seller_issue_profile(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller with issues: counts by severity and total (issues of unknown sellers are dropped)."""
    per = ledger.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count_if(F.col("severity") == "Critical").alias("critical"),
        F.count_if(F.col("severity") == "Warning").alias("warning"),
        F.count_if(F.col("severity") == "Info").alias("info"),
        F.count(F.lit(1)).alias("total"),
    )
    return per.join(sellers.select("seller_id"), "seller_id", "left_semi").select(
        "seller_id", *[F.col(c).cast("long") for c in ("critical", "warning", "info", "total")]
    )



def invoice_item_reconciliation(invoices: DataFrame, items: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Invoices whose stated total disagrees with the sum of their line items.

    Exact repeated item rows count once (they are load artefacts); NULL item
    amounts are ignored.  One row per invoice with at least one item whose
    stated total is NULL or differs from the item sum by more than
    ``tolerance``.  Items of unknown invoices are not reported here.
    """
    per_invoice = (
        items.groupBy("invoice_id", "item_type", "amount").agg(F.lit(1).alias("_one"))
        .groupBy("invoice_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("items_total"), F.count(F.lit(1)).alias("item_rows"))
    )
    j = invoices.select("invoice_id", "seller_id", F.col("total").alias("stated_total")).join(per_invoice, "invoice_id")
    diff = (F.col("stated_total") - F.col("items_total")).cast(MONEY_SUM)
    off = F.col("stated_total").isNull() | (F.abs(diff) > F.lit(tolerance).cast("decimal(10,4)"))
    return j.where(off).select(
        "invoice_id", "seller_id", "stated_total", "items_total", F.col("item_rows").cast("long"), diff.alias("difference")
    )
