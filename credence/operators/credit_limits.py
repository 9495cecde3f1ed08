"""Granting new credit within the sellers' limits."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.columns import DEFAULT_AS_OF
from credence.operators.currency import in_preferred_currency, judged_requests, seller_totals_in_preferred_currency
from credence.operators.incremental import CREDIT_COLUMNS, parse_date
from credence.sources.store import SnapshotStore

DECISION = "used_before decimal(38,8), approved boolean"
# Sums of 38-digit amounts stay exact.
EXACT = Context(prec=60)


def within_limits(pages: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide requests that come seller by seller in order of arrival; only the current seller's used credit is kept."""
    seller, used = None, Decimal(0)
    for page in pages:
        before, approved = [], []
        for asking, start, amount, limit in zip(page["seller_id"], page["used"], page["amount_in_preferred"], page["credit_limit"]):
            if asking != seller:
                seller, used = asking, start
            after = EXACT.add(used, amount)
            before.append(used)
            approved.append(limit is None or after <= limit)
            if approved[-1]:
                used = after
        yield page.assign(used_before=before, approved=approved)


def credit_limit_approval(requests: DataFrame, credits: DataFrame, sellers: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approve each acceptable credit request that, with the credit its seller has used by then, stays within the limit.

    Requests are decided in order of arrival. A declined one uses nothing, so a smaller one after it may pass; a seller
    without limit gets every request. Of several requests with one credit_id the last to arrive counts. Money is in
    the seller's preferred currency. Each decision depends on those before it, so the requests of one seller
    pass through one task; they are sorted by Spark and read as a stream, which takes the same memory for any number.

    Returned beside the decision are the columns of the credit that an approved request becomes.
    """
    arrival = F.struct("arrived_at", "source_file", "line_no")
    accepted = judged_requests(requests, credits, sellers).where("reject_reason is null").select(
        F.col("_cid").alias("credit_id"), arrival.alias("arrival"), F.col("_sid").alias("seller_id"), F.col("_amount").alias("amount"),
        F.to_date("arrived_at").alias("issue_date"), parse_date(F.col("_due")).alias("due_date"), F.lit("new").alias("status"),
        F.col("_chosen").alias("currency"), F.col("_pref").alias("preferred_currency"),
    )
    values = F.struct(*[c for c in accepted.columns if c != "credit_id"])
    latest = accepted.groupBy("credit_id").agg(F.max_by(values, "arrival").alias("r")).select("credit_id", "r.*")
    used = seller_totals_in_preferred_currency(credits, sellers, rates, as_of).select("seller_id", F.col("total_in_preferred").alias("used"))
    asked = in_preferred_currency(latest, rates, as_of).join(sellers.select("seller_id", "credit_limit"), "seller_id").join(used, "seller_id", "left")
    asked = asked.withColumn("used", F.coalesce("used", F.lit(0)).cast("decimal(38,8)")).select(
        *CREDIT_COLUMNS, "arrival.*", "amount_in_preferred", "used", "credit_limit"
    )
    in_order = asked.repartition("seller_id").sortWithinPartitions("seller_id", "arrived_at", "source_file", "line_no")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in asked.schema)
    return in_order.mapInPandas(within_limits, f"{columns}, {DECISION}").drop("arrived_at", "source_file", "line_no", "used")


def issue_within_limits(store: SnapshotStore, requests: DataFrame, sellers: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Decide ``requests`` against the stored credits, append the approved ones to them, and return the decisions.

    The decisions are written before the credits change, and the new credits appear in one step. Run again, the
    approved requests are known credits, and the declined ones still do not fit.
    """
    path = f"{store.root}/_limit_decisions/run-{uuid.uuid4().hex[:12]}"
    decided = credit_limit_approval(requests, store.read("credits"), sellers, rates, as_of)
    decided.write.parquet(path)
    decisions = store.spark.read.schema(decided.schema).parquet(path)
    approved = decisions.where("approved").select(*CREDIT_COLUMNS)
    if not approved.isEmpty():
        store.append("credits", approved)
    return decisions.select("credit_id", "seller_id", "amount_in_preferred", "used_before", "credit_limit", "approved")
