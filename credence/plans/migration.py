"""Currency migration jobs over a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from credence.functions.columns import DEFAULT_AS_OF
from credence.operators import migration as M
from credence.session import work_dir
from credence.sources.store import SnapshotStore
from credence.sources.tables import Dataset, read_table


def currency_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the five tables of ``folder`` into a fresh store and report the checks."""
    tables = Dataset(spark, folder)
    return M.migrate_currency(spark, {n: tables[n] for n in M.MIGRATED_TABLES}, os.path.join(work_dir(spark, "currency_migration"), "store"))


def migration_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot credits, publish a failed migration of it, restore the snapshot and return the restored table."""
    store = SnapshotStore(spark, os.path.join(work_dir(spark, "migration_rollback"), "store"))
    credits = read_table(spark, folder, "credits")
    snapshot = store.write("credits", credits)
    failed = M.backfill_default(store.read_path(snapshot), "currency")
    store.write("credits", failed)
    M.restore_snapshot(store, "credits", snapshot)
    return store.read("credits")


def verify_default_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Per migrated table: does its currency column exist and hold only USD, without NULLs?"""
    tables = Dataset(spark, folder)
    return M.verify_default_currency({n: tables[n] for n in M.MIGRATED_TABLES})


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that break the migrated schema's constraints, one row per table, row key and violation."""
    tables = Dataset(spark, folder)
    return M.constraint_violations({n: tables[n] for n in M.MIGRATED_TABLES + ("exchange_rates",)})


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five migrated tables, for before-and-after comparison."""
    tables = Dataset(spark, folder)
    return M.table_row_counts({n: tables[n] for n in M.MIGRATED_TABLES})


def currency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of credits per stored currency value, NULL included."""
    return M.currency_distribution(read_table(spark, folder, "credits"))


def currency_health_probe(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One monitoring row: stored rate rows, distinct stored credit currencies and the check time."""
    return M.currency_health_probe(read_table(spark, folder, "exchange_rates"), read_table(spark, folder, "credits"), as_of)
