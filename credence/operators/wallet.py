"""Wallet transactions: which requested ones are accepted, booking each once, and payouts held against invoices."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import BASE_CURRENCY, CURRENCIES, DEFAULT_AS_OF, date_literal, empty_to_null, norm_lower
from credence.operators.incremental import parse_amount, parse_int
from credence.operators.quality import with_invoice_total
from credence.sources.store import SnapshotStore

WALLET_COLUMNS = ("transaction_id", "seller_id", "type", "amount", "created_at", "currency")


def wallet_intake(requests: DataFrame, wallet: DataFrame, sellers: DataFrame) -> DataFrame:
    """Accept or reject each line of ``requests``, with the transaction that an accepted line becomes.

    The first check that fails names the rejection: bad_request (id, seller or amount missing or
    not readable), unknown_seller, unknown_currency, duplicate. A missing currency is the seller's preferred one.
    An id is new once: it must not be in ``wallet``, and of several good lines with it only the first
    to arrive is accepted. A line that was delivered again is one line.
    """
    lines = requests.dropDuplicates(["source_file", "line_no"]).select(
        "source_file", "line_no", "arrived_at", empty_to_null("transaction_id").alias("transaction_id"),
        parse_int(empty_to_null("seller_id")).alias("seller_id"), F.lower(empty_to_null("type")).alias("type"),
        parse_amount(empty_to_null("amount")).alias("amount"), F.upper(empty_to_null("currency")).alias("asked"),
    )
    preferred = sellers.select("seller_id", F.coalesce(F.upper(empty_to_null("preferred_currency")), F.lit(BASE_CURRENCY)).alias("preferred"))
    known = lines.join(preferred, "seller_id", "left").withColumn("currency", F.coalesce("asked", "preferred"))
    unreadable = F.col("transaction_id").isNull() | F.col("seller_id").isNull() | F.col("amount").isNull()
    failed = (
        F.when(unreadable, "bad_request").when(F.col("preferred").isNull(), "unknown_seller")
        .when(~F.col("currency").isin(*CURRENCIES), "unknown_currency")
    )
    checked = known.withColumn("failed", failed)

    arrival = F.struct("arrived_at", "source_file", "line_no")
    first = checked.where("failed is null").groupBy("transaction_id").agg(F.min(arrival).alias("first"))
    new = first.join(wallet.select("transaction_id"), "transaction_id", "left_anti")
    reason = F.coalesce("failed", F.when(F.col("first").isNull() | (F.col("first") != arrival), "duplicate"))
    judged = checked.join(new, "transaction_id", "left").withColumn("reject_reason", reason)
    accepted = F.col("reject_reason").isNull()
    return judged.select(
        "source_file", "line_no", "transaction_id", accepted.alias("accepted"), "reject_reason",
        *[F.when(accepted, F.col(c)).alias(c) for c in ("seller_id", "type", "amount", "currency")],
        F.when(accepted, F.col("currency") != F.col("preferred")).alias("currency_mismatch"),
        F.when(accepted, F.col("arrived_at")).alias("created_at"),
    )


def book_wallet_requests(store: SnapshotStore, requests: DataFrame, sellers: DataFrame) -> DataFrame:
    """Judge ``requests`` against the stored wallet, append the accepted ones to it, and return the decisions.

    The decisions are written before the wallet changes, and the new rows become part of it in one
    step. Requests that are sent again after a stop or a finished run find their ids booked and change nothing.
    """
    path = f"{store.root}/_wallet_decisions/run-{uuid.uuid4().hex[:12]}"
    judged = wallet_intake(requests, store.read("wallet_transactions"), sellers)
    judged.write.parquet(path)
    decisions = store.spark.read.schema(judged.schema).parquet(path)
    accepted = decisions.where("accepted").select(*WALLET_COLUMNS)
    if not accepted.isEmpty():
        store.append("wallet_transactions", accepted)
    return decisions


def payout_gap_periods(wallet: DataFrame, invoices: DataFrame, items: DataFrame | None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each seller the unbroken runs of weeks in which its payouts disagreed with its invoices.

    Weeks begin on Sunday; those that ended before ``as_of`` count. At the end of a week all payouts so far are held
    against all invoices whose period ended before the week. The ``gap`` is open if it is more than 0.01 and more than half
    a percent of what was due. It only changes in weeks with a movement, so one row per such week describes the
    weeks up to the next one too, and no calendar of weeks is built. Rows without seller or date are left out, missing amounts count 0.
    """
    sunday = lambda day: F.date_sub(day, F.dayofweek(day) - 1)
    end = F.col("period_end").cast("date")
    due = with_invoice_total(invoices, items).select("seller_id", F.date_add(sunday(end), 7).alias("week"), F.col("invoice_total").alias("due"))
    paid = wallet.where(norm_lower("type") == "invoice_payout").select("seller_id", sunday(F.col("created_at").cast("date")).alias("week"), F.col("amount").alias("paid"))
    over = sunday(date_literal(as_of))  # the first week that does not count
    moved = due.unionByName(paid, allowMissingColumns=True).where(F.col("seller_id").isNotNull() & (F.col("week") < over))
    weekly = moved.groupBy("seller_id", "week").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("due", "paid")])

    in_time = Window.partitionBy("seller_id").orderBy("week")
    so_far = weekly.select("seller_id", "week", F.coalesce(F.lead("week").over(in_time), over).alias("next"), *[F.sum(c).over(in_time).cast("decimal(28,2)").alias(c) for c in ("due", "paid")])
    gaps = so_far.withColumn("gap", (F.col("paid") - F.col("due")).cast("decimal(28,2)"))
    gaps = gaps.withColumn("open", (F.col("due") > 0) & (F.abs("gap") > F.expr("0.01")) & (F.abs("gap") * 200 > F.col("due")))
    begins = F.col("open") & ~F.coalesce(F.lag("open").over(in_time), F.lit(False))
    runs = gaps.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_time)).where("open").groupBy("seller_id", "run").agg(
        F.min("week").alias("first_week"), F.date_sub(F.max("next"), 7).alias("last_week"), F.min_by("gap", "week").alias("first_gap"), F.max_by("gap", "week").alias("last_gap"),
    )
    weeks = (F.date_diff("last_week", "first_week") / 7 + 1).cast("long")
    return runs.select("seller_id", "first_week", "last_week", weeks.alias("weeks"), "first_gap", "last_gap", (F.col("last_week") == F.date_sub(over, 7)).alias("ongoing"))
