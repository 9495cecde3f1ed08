"""What becomes of a credit after its issue: the statuses it passes, how it is repaid and what it brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import APPROVED_STATUSES, DEFAULT_AS_OF, date_literal, norm_lower, norm_upper
from credence.operators.currency import CONVERTED, with_base_rate
from credence.operators.temporal import prefix_totals_before

# Narrower than a converted amount by two digits, so that differences keep all their decimals.
MONEY_USD = "decimal(36,8)"


def credit_status_timeline(histories: DataFrame) -> DataFrame:
    """One row for each period that a credit spent in one status, numbered in time order.

    Successive events with the same status are one period. At a shared instant only the alphabetically greatest
    status counts, so repeated rows change nothing. A credit's last period is open: it has no left_at and no duration.
    Events without status or time are left out.
    """
    said = histories.select("credit_id", "changed_at", norm_lower("status").alias("status")).where("status is not null and changed_at is not null")
    events = said.groupBy("credit_id", "changed_at").agg(F.max("status").alias("status"))
    in_time = Window.partitionBy("credit_id").orderBy("changed_at")
    entered = events.withColumn("before", F.lag("status").over(in_time)).where("before is null or before <> status")
    periods = entered.select(
        "credit_id", F.row_number().over(in_time).cast("long").alias("period_no"), "status",
        F.col("changed_at").alias("entered_at"), F.lead("changed_at").over(in_time).alias("left_at"),
    )
    return periods.withColumn("seconds_in_status", F.expr("(left_at - entered_at) div interval '1' second"))


def credit_repayment_aging(credits: DataFrame, invoices: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How much of each granted credit is repaid, what is still owed and for how many days it is overdue, in US dollars.

    The repayments withheld on a seller's invoices settle its credits in order of issue, each in full before the next.
    A credit is thus repaid by the part of the repayments that is left after all credits before it. What was granted
    before comes from two running sums: over the days of a seller, and over the credits of one day. So a seller
    with very many credits is no single group. Credits without seller, positive amount or issue date by ``as_of`` are left out.
    """
    day = date_literal(as_of)
    granted = credits.where(norm_lower("status").isin(*APPROVED_STATUSES) & (F.col("amount") > 0) & (F.col("issue_date") <= day) & F.col("seller_id").isNotNull())
    owed = with_base_rate(granted, rates, as_of).select(
        "credit_id", "seller_id", "issue_date", "due_date", (F.col("amount") * F.col("base_rate")).cast(MONEY_USD).alias("amount_usd")
    )
    withheld = with_base_rate(invoices.where((F.col("period_end") <= day) & F.col("seller_id").isNotNull()), rates, as_of)
    repaid = withheld.groupBy("seller_id", "base_rate").agg(F.sum("credits_due").cast("decimal(26,2)").alias("due"))
    repaid = repaid.groupBy("seller_id").agg(F.sum(F.col("due") * F.col("base_rate")).cast(MONEY_USD).alias("repaid"))

    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    days = owed.groupBy("seller_id", "issue_date").agg(F.sum("amount_usd").alias("granted"))
    days = days.select("seller_id", "issue_date", F.sum("granted").over(earlier("seller_id").orderBy("issue_date")).alias("days_before"))
    same_day = F.sum("amount_usd").over(earlier("seller_id", "issue_date").orderBy("credit_id"))
    settled = owed.withColumn("day_before", same_day).join(days, ["seller_id", "issue_date"]).join(repaid, "seller_id", "left")

    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY_USD)
    left = (amount("repaid") - (amount("days_before") + amount("day_before")).cast(MONEY_USD)).cast(MONEY_USD)
    part = F.least(F.col("amount_usd"), F.greatest(left, F.lit(0).cast(MONEY_USD)))
    rest = (F.col("amount_usd") - F.col("repaid_usd")).cast(CONVERTED)
    overdue = F.when((F.col("outstanding_usd") > 0) & (F.col("due_date") < day), F.date_diff(day, F.col("due_date"))).otherwise(0)
    return settled.withColumn("repaid_usd", part).withColumn("outstanding_usd", rest).select(
        "credit_id", "seller_id", F.col("amount_usd").cast(CONVERTED), F.col("repaid_usd").cast(CONVERTED), "outstanding_usd", overdue.alias("days_overdue")
    )


def repayment_curves(credits: DataFrame, sellers: DataFrame, histories: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per market and month of issue, how much of the granted credit was repaid by the end of each month since.

    A credit is repaid when its history first says paid. The curve of a cohort runs from its month of issue to the last
    month that ended before ``as_of``, also through months without repayment. Credits that are paid at an unknown
    time are only counted, as ``undated``. Credits are summed by seller before they meet the markets.
    """
    paid = histories.where((norm_lower("status") == "paid") & F.col("changed_at").isNotNull()).groupBy("credit_id").agg(F.min("changed_at").alias("repaid_at"))
    granted = credits.where(norm_lower("status").isin(*APPROVED_STATUSES) & (F.col("amount") > 0) & F.col("issue_date").isNotNull())
    month = lambda day: F.trunc(day, "month")
    dated = with_base_rate(granted, rates, as_of).withColumn("issue_month", month("issue_date")).join(paid, "credit_id", "left")
    since = F.when(F.col("repaid_at").isNotNull(), F.greatest(F.months_between(month("repaid_at"), "issue_month"), F.lit(0)).cast("int"))
    dated = dated.withColumn("months_since", since).withColumn("undated", F.col("repaid_at").isNull() & (norm_lower("status") == "paid"))

    usd = (F.col("amount") * F.col("base_rate")).cast(MONEY_USD)
    per_seller = dated.groupBy("seller_id", "issue_month", "months_since").agg(
        F.count_if(~F.col("undated")).alias("credits"), F.sum(F.when(~F.col("undated"), usd)).alias("usd"), F.count_if("undated").alias("undated")
    )
    markets = sellers.select("seller_id", norm_upper("market").alias("market"))
    found = per_seller.join(markets, "seller_id", "left").drop("seller_id")
    over = month(date_literal(as_of))  # the first month that has not ended
    cohorts = found.where(F.col("issue_month") < over).select("market", "issue_month").distinct()
    calendar = cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), F.months_between(over, "issue_month").cast("int") - 1)))
    monthly = found.unionByName(calendar, allowMissingColumns=True).groupBy("market", "issue_month", "months_since").agg(*[F.sum(c).alias(c) for c in ("credits", "usd", "undated")])

    cohort = Window.partitionBy("market", "issue_month")
    repaid = lambda c: F.sum(F.when(F.col("months_since").isNotNull(), F.col(c))).over(cohort.orderBy("months_since"))
    curves = monthly.select(
        "market", "issue_month", F.col("months_since").cast("long").alias("months_since"),
        *[F.coalesce(value, F.lit(0)).cast(kind).alias(name) for name, value, kind in (
            ("credits", F.sum("credits").over(cohort), "long"), ("amount_usd", F.sum("usd").over(cohort), CONVERTED),
            ("repaid_credits", repaid("credits"), "long"), ("repaid_usd", repaid("usd"), CONVERTED), ("undated", F.sum("undated").over(cohort), "long"),
        )],
    )
    share = F.try_divide(F.col("repaid_usd").cast("double"), F.col("amount_usd").cast("double"))
    ended = F.add_months("issue_month", F.col("months_since").cast("int")) < over
    return curves.where(ended).select(
        "market", "issue_month", "months_since", "credits", "amount_usd", "repaid_credits", "repaid_usd", share.alias("repaid_share"), "undated"
    )


def credit_lead_uplift(credits: DataFrame, leads: DataFrame, sellers: DataFrame, days: int = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per market, the confirmed leads of sellers in the ``days`` before and after each credit they were granted.

    Only credits with both periods whole count: the seller had signed up before the first began, and the second
    ended by ``as_of``. A period's leads are the difference of two running totals over the days of a seller, so no credit is
    joined with single leads, and credits of one seller and day share their totals.
    """
    issued = credits.where(norm_lower("status").isin(*APPROVED_STATUSES)).groupBy("seller_id", "issue_date").agg(F.count(F.lit(1)).alias("credits"))
    known = sellers.select("seller_id", norm_upper("market").alias("market"), "signup_date")
    begin, end = F.date_sub("issue_date", days), F.date_add("issue_date", days)
    whole = issued.join(known, "seller_id").where((F.col("signup_date") <= begin) & (end <= date_literal(as_of))).drop("signup_date")

    # What the total up to a boundary adds to the period before and to the period after.
    boundary = lambda day, before, after: F.struct(day.alias("day"), F.lit(before).alias("before"), F.lit(after).alias("after"))
    bounds = whole.select("*", F.inline(F.array(boundary(begin, -1, 0), boundary(F.col("issue_date"), 1, -1), boundary(end, 0, 1))))
    confirmed = leads.where(norm_lower("status") == "confirmed").select("seller_id", F.to_date("created_at").alias("day"), F.lit(1).alias("leads"), F.col("amount").alias("value"))
    totals = prefix_totals_before(bounds, confirmed, "seller_id", "day", ["leads", "value"])
    sums = [F.sum(F.col(p) * F.col(c)).alias(f"{c}_{p}") for c in ("leads", "value") for p in ("before", "after")]
    periods = bounds.join(totals, ["seller_id", "day"]).groupBy("market", "seller_id", "issue_date", "credits").agg(*sums)

    per_credit = lambda c, kind: F.sum(F.col(c) * F.col("credits")).cast(kind).alias(c)
    ups = F.coalesce(F.sum(F.when(F.col("leads_after") > F.col("leads_before"), F.col("credits"))), F.lit(0)).alias("credits_up")
    by_market = periods.groupBy("market").agg(
        *[per_credit(c, "long") for c in ("leads_before", "leads_after")], *[per_credit(c, "decimal(28,2)") for c in ("value_before", "value_after")],
        ups, F.sum("credits").alias("credits"),
    )
    uplift = F.try_divide(F.col("leads_after").cast("double"), F.col("leads_before").cast("double")) - 1
    return by_market.select("market", "credits", "leads_before", "leads_after", "value_before", "value_after", "credits_up", uplift.alias("uplift"))
