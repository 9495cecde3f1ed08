"""The daily activity of each market, kept as a table that dashboards read instead of the facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.functions.columns import BASE_CURRENCY, norm_currency, norm_lower, norm_upper
from credence.functions.joins import broadcast_if_bounded
from credence.operators.currency import CONVERTED, RATE_BROADCAST_MAX_ROWS
from credence.sources.store import SnapshotStore

HISTORY = "market_daily_history"
# The day column of each fact table.
FACT_DAYS = {"credits": "issue_date", "leads": "created_at", "invoices": "period_start", "wallet_transactions": "created_at"}
COUNTS = ("credits", "leads", "confirmed_leads", "invoices", "wallet_transactions")
SUMS = ("credits_usd", "confirmed_leads_usd", "sales_usd", "fees_usd", "wallet_usd")
COLUMNS = (
    "market", "day", "credits", "credits_usd", "leads", "confirmed_leads", "confirmed_leads_usd",
    "invoices", "sales_usd", "fees_usd", "wallet_transactions", "wallet_usd",
)


def _measures(table: str) -> dict:
    """What one row of ``table`` adds to each count and sum of its day."""
    if table == "leads":
        confirmed = norm_lower("status") == "confirmed"
        return {"leads": F.lit(1), "confirmed_leads": F.when(confirmed, 1), "confirmed_leads_usd": F.when(confirmed, F.col("amount"))}
    if table == "invoices":
        return {"invoices": F.lit(1), "sales_usd": F.col("sales_amount"), "fees_usd": F.col("fees")}
    return {table: F.lit(1), {"credits": "credits_usd", "wallet_transactions": "wallet_usd"}[table]: F.col("amount")}


def rate_periods(rates: DataFrame) -> DataFrame:
    """The rates to US dollars with the days in which each is the latest: from ``since`` up to, not including, ``until``."""
    to_base = rates.where(F.col("to_currency") == BASE_CURRENCY)
    dated = to_base.groupBy(F.col("from_currency").alias("currency"), F.col("effective_date").alias("since")).agg(F.max("rate").alias("rate"))
    return dated.withColumn("until", F.lead("since").over(Window.partitionBy("currency").orderBy("since")))


def market_daily_history(tables: Mapping[str, DataFrame], days: DataFrame | None = None) -> DataFrame:
    """One row for each market and day with a credit, lead, invoice or wallet transaction; money in dollars at that day's rates.

    Facts without a date are left out; those of unknown sellers belong to the NULL market. The facts are summed by
    seller, day and currency before they meet sellers and rates. With ``days`` (a column day) only those are computed.
    """
    parts = None
    # The outer bounds reach the scans, so files and row groups of other times are not read.
    first, last = (None, None) if days is None else days.agg(F.min("day"), F.max("day")).first()
    for table, date in FACT_DAYS.items():
        facts = tables[table].where(F.col(date).isNotNull())
        if days is not None:
            facts = facts.where((F.col(date) >= F.lit(first)) & (F.col(date) < F.date_add(F.lit(last), 1)))
        measures = _measures(table)
        rows = facts.select("seller_id", F.col(date).cast("date").alias("day"), norm_currency("currency").alias("currency"), *[c.alias(n) for n, c in measures.items()])
        if days is not None:
            rows = rows.join(days, "day", "left_semi")
        part = rows.groupBy("seller_id", "day", "currency").agg(*[F.sum(n).alias(n) for n in measures])
        parts = part if parts is None else parts.unionByName(part, allowMissingColumns=True)

    markets = tables["sellers"].select("seller_id", norm_upper("market").alias("market"))
    sums = [F.sum(n).alias(n) for n in COUNTS] + [F.sum(n).cast("decimal(25,2)").alias(n) for n in SUMS]
    by_market = parts.join(markets, "seller_id", "left").groupBy("market", "day", "currency").agg(*sums)
    periods = broadcast_if_bounded(rate_periods(tables["exchange_rates"]).withColumnRenamed("currency", "from"), RATE_BROADCAST_MAX_ROWS)
    valid = (F.col("currency") == F.col("from")) & (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    priced = by_market.join(periods, valid, "left").withColumn("rate", F.coalesce("rate", F.lit(1)).cast("decimal(12,6)"))
    total = lambda value, kind, name: F.coalesce(F.sum(value), F.lit(0)).cast(kind).alias(name)
    counts = [total(F.col(n), "long", n) for n in COUNTS]
    money = [total(F.col(n) * F.col("rate"), CONVERTED, n) for n in SUMS]
    return priced.groupBy("market", "day").agg(*counts, *money).select(*COLUMNS)


def changed_days(changed: Mapping[str, DataFrame], stored: DataFrame) -> DataFrame:
    """The days that differ after a load: those of the changed facts, and all stored ones since the first changed rate."""
    days = stored.select("day").limit(0)
    for table, date in FACT_DAYS.items():
        if table in changed:
            days = days.unionByName(changed[table].where(F.col(date).isNotNull()).select(F.col(date).cast("date").alias("day")))
    if "exchange_rates" in changed:
        since = changed["exchange_rates"].agg(F.min("effective_date")).first()[0]
        days = days.unionByName(stored.where(F.col("day") >= F.lit(since).cast("date")).select("day"))
    return days.distinct()


def refresh_market_history(store: SnapshotStore, tables: Mapping[str, DataFrame], changed: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Bring the stored history up to date with ``tables`` and return it as stored.

    ``changed`` names the tables that a load altered, each with the rows it added or removed; of an altered row both the
    old and the new version. Only their days are read again. Without it, without a stored history, or if
    sellers changed (who may have moved to another market), the whole history is computed.
    """
    stored = store.read(HISTORY)
    if stored is None or changed is None or "sellers" in changed:
        store.write(HISTORY, market_daily_history(tables))
        return store.read(HISTORY)
    days = store.read_path(store.write(f"{HISTORY}_days", changed_days(changed, stored)))
    if not days.isEmpty():
        kept = stored.join(days, "day", "left_anti").select(*COLUMNS)
        store.write(HISTORY, kept.unionByName(market_daily_history(tables, days)))
    return store.read(HISTORY)
