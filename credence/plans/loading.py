"""Loading jobs: the full typed load, the credit landing-batch merge and its reports,
plus table layout and keyless-table checks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.operators import incremental as E
from credence.operators.credit_limits import issue_within_limits
from credence.operators.ordering import stored_row_ids
from credence.operators.wallet import book_wallet_requests
from credence.plans.table_loads import load_tables
from credence.session import work_dir
from credence.sources.conform import conform
from credence.sources.schemas import TABLE_SCHEMAS
from credence.sources.store import SnapshotStore
from credence.sources.tables import Dataset, read_table, table_path

SUMMARY_COLUMNS = ("table_name", "records", "quarantined", "inserted", "updated", "skipped", "rejected", "unknown_sellers")


def _t(spark: SparkSession, folder: str):
    return lambda name: read_table(spark, folder, name)


# --------------------------------------------------------------------------
# Loads of the ten tables
# --------------------------------------------------------------------------

def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tables of ``folder`` loaded into a fresh, empty store; one summary row per table."""
    return load_tables(spark, folder, work_dir(spark, "full_load")).select(*SUMMARY_COLUMNS)


# --------------------------------------------------------------------------
# Credit landing batch
# --------------------------------------------------------------------------

def credit_update_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-batch lines that cannot be loaded, with every reason, once per source line.

    The rows are written beside the credits target (``<work>/quarantine``) and returned as stored.
    """
    path = os.path.join(work_dir(spark, "credit_update_quarantine"), "quarantine")
    rows = E.quarantine_credit_updates(read_table(spark, folder, "credit_updates"))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def credit_change_classification(spark: SparkSession, folder: str) -> DataFrame:
    """insert, update or skip for every credit key of the landing batch against the stored credits."""
    t = _t(spark, folder)
    winners = E.winning_credit_rows(t("credit_updates"))
    return E.classify_credit_changes(winners, t("credits")).select("credit_id", "change_type")


def credit_load_summary(spark: SparkSession, folder: str, run_at="2026-01-01 00:00:00") -> DataFrame:
    """Counts of one credits batch load; the row is also written as JSON lines beside the run."""
    t = _t(spark, folder)
    batch = t("credit_updates")
    changes = E.classify_credit_changes(E.winning_credit_rows(batch), t("credits"))
    summary = E.credit_load_summary(batch, changes, run_at)
    path = os.path.join(work_dir(spark, "credit_load_summary"), "summary")
    summary.write.mode("overwrite").json(path)
    return spark.read.schema(summary.schema).json(path)


def apply_credit_batch(spark: SparkSession, batch: DataFrame, credits: DataFrame, out_dir: str, run_at="2026-01-01 00:00:00") -> DataFrame:
    """Merge ``batch`` into ``credits`` under ``out_dir`` and return the table as stored afterwards."""
    result = E.upsert_credit_batch(spark, batch, credits, out_dir, run_at)
    if result["table"] is None:
        return credits.select(*E.CREDIT_COLUMNS)
    return spark.read.parquet(result["table"])


def credit_batch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The credits table after merging the landing batch, written as a new snapshot under the work folder."""
    t = _t(spark, folder)
    return apply_credit_batch(spark, t("credit_updates"), t("credits"), work_dir(spark, "credit_batch_upsert"))


def wallet_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject the requested wallet transactions of ``folder``, and book the accepted ones in a store of their own.

    The store starts with the wallet table where it lies; only new rows are written.
    """
    t = _t(spark, folder)
    store = SnapshotStore(spark, work_dir(spark, "wallet_intake"))
    store.publish("wallet_transactions", table_path(folder, "wallet_transactions"))
    return book_wallet_requests(store, t("wallet_requests"), t("sellers"))


def credit_limit_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Decide the new credit requests of ``folder`` within the sellers' limits, and issue the approved ones in a store of their own.

    The store starts with the credits table where it lies; only new credits are written.
    """
    t = _t(spark, folder)
    store = SnapshotStore(spark, work_dir(spark, "credit_limit_approval"))
    store.publish("credits", table_path(folder, "credits"))
    return issue_within_limits(store, t("credit_updates"), t("sellers"), t("exchange_rates"))


# --------------------------------------------------------------------------
# Warnings, keyless tables, surrogate ids, conformance, layout
# --------------------------------------------------------------------------

def unknown_seller_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact table: how many distinct seller ids are missing from sellers, and the five smallest."""
    return E.unknown_seller_keys(Dataset(spark, folder))


def keyless_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and conflicting repeats in the three tables without a natural key."""
    return E.keyless_duplicate_report(Dataset(spark, folder))


def surrogate_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """invoice_items with row_id 1..n; reruns over the same stored files give the same ids."""
    items = read_table(spark, folder, "invoice_items")
    return stored_row_ids(items, "row_id").select("row_id", "invoice_id", "item_type", "amount")


CONFORMED_TABLES = ("sellers", "credits", "leads", "invoices", "invoice_items", "wallet_transactions")


def conformance_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Per conformed table and declared column: its type, rows and NULL values after conformance."""
    parts = []
    for name, df in frames.items():
        schema = TABLE_SCHEMAS[name]
        conformed = conform(df, schema)
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in schema.columns]
        stats = conformed.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(conformed.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col(c).cast("long").alias("null_values"))
            for c in schema.columns
        ]))
        parts.append(stats.select(F.lit(name).alias("table_name"), F.col("_rows").cast("long").alias("row_count"), stacked.alias("c")).select(
            "table_name", "c.column_name", "c.data_type", "row_count", "c.null_values"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the six fact and dimension sources and report each declared column after conformance."""
    tables = Dataset(spark, folder)
    return conformance_report({n: tables[n] for n in CONFORMED_TABLES if n in tables})


def write_clustered(
    spark: SparkSession,
    df: DataFrame,
    location: str,
    partition_by: str,
    cluster_by: list[str],
    table: str,
) -> DataFrame:
    """Write ``df`` as a catalog table partitioned by ``partition_by`` and clustered by ``cluster_by``.

    Rows are range-partitioned on (partition column, cluster columns) so a
    key owning a large share of the rows spreads over several files, then
    sorted inside each file so Parquet min/max statistics skip row groups on
    lookups.  ``ANALYZE TABLE`` collects table and column statistics for the
    optimizer.  Returns the table as read back.
    """
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartitionByRange(n, partition_by, *cluster_by).sortWithinPartitions(partition_by, *cluster_by)
    clustered.write.mode("overwrite").partitionBy(partition_by).option("path", location).saveAsTable(table)
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(table).select(*df.columns)


def write_clustered_leads(spark: SparkSession, leads: DataFrame, location: str, table: str | None = None) -> DataFrame:
    """Leads partitioned by creation month and clustered by seller, status and time."""
    shaped = leads.withColumn("created_month", F.trunc("created_at", "month").cast("date"))
    return write_clustered(
        spark, shaped, location, "created_month", ["seller_id", "status", "created_at"],
        table or f"leads_by_month_{uuid.uuid4().hex[:10]}",
    )


def clustered_fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Leads rewritten partitioned by month and clustered by seller for lookups, with statistics, as read back."""
    leads = read_table(spark, folder, "leads")
    return write_clustered_leads(spark, leads, os.path.join(work_dir(spark, "clustered_fact_layout"), "leads"))
