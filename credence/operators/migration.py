"""Currency migration: defaults, constraint checks, verification and snapshot/restore.

The migration gives five tables a filled currency column.  It writes the
migrated tables as unpublished snapshots, verifies row counts and defaults
against them, and switches all tables at once only when every check
passes; otherwise the pre-migration snapshots stay the published tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import BASE_CURRENCY, CURRENCIES, DEFAULT_AS_OF, rounded_ratio, ts_literal
from credence.sources.schemas import CURRENCY_COLUMNS
from credence.sources.store import SnapshotStore

MIGRATED_TABLES = ("credits", "leads", "invoices", "wallet_transactions", "sellers")

# Range clustering of each migrated table: by seller, then time, so a seller's rows share few
# files and a seller with many rows still spreads over several of them.
CLUSTER = {
    "credits": ("seller_id", "issue_date"),
    "leads": ("seller_id", "created_at"),
    "invoices": ("seller_id", "period_start"),
    "wallet_transactions": ("seller_id", "created_at"),
    "sellers": ("seller_id",),
}

# Sort order inside each file for the access paths: seller, status, date, currency.
LAYOUT = {
    "credits": ("seller_id", "status", "issue_date", "currency"),
    "leads": ("seller_id", "status", "created_at", "currency"),
    "invoices": ("seller_id", "period_start", "currency"),
    "wallet_transactions": ("seller_id", "type", "created_at", "currency"),
    "sellers": ("seller_id",),
}


def backfill_default(df: DataFrame, column: str, value: str = BASE_CURRENCY) -> DataFrame:
    """Replace NULL in ``column`` with ``value`` (adding the column when absent); other values stay."""
    if column not in df.columns:
        return df.withColumn(column, F.lit(value))
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def add_currency_columns(tables: Mapping[str, DataFrame], default: str = BASE_CURRENCY) -> dict[str, DataFrame]:
    """Each migrated table with its currency column filled (NULL becomes ``default``)."""
    return {name: backfill_default(tables[name], CURRENCY_COLUMNS[name], default) for name in MIGRATED_TABLES if name in tables}


def table_row_counts(tables: Mapping[str, DataFrame], names=MIGRATED_TABLES) -> DataFrame:
    """Row counts per table, repeated rows included."""
    parts = [tables[n].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names if n in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """PASS or FAIL per table on equal row counts; both inputs are ``table_row_counts`` frames."""
    b = before.select("table_name", F.col("row_count").alias("rows_before"))
    a = after.select("table_name", F.col("row_count").alias("rows_after"))
    return b.join(a, "table_name", "full_outer").select(
        "table_name", "rows_before", "rows_after",
        F.when(F.col("rows_before").eqNullSafe(F.col("rows_after")), "PASS").otherwise("FAIL").alias("counts_match"),
    )


def verify_default_currency(tables: Mapping[str, DataFrame], names=MIGRATED_TABLES) -> DataFrame:
    """Per table: the currency column exists and holds only the exact value USD, without NULLs."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for n in names:
        df = tables[n]
        col = CURRENCY_COLUMNS[n]
        if col not in df.columns:
            parts.append(spark.createDataFrame([(n, False, 0, 0, "FAIL")],
                                               "table_name string, has_column boolean, distinct_values bigint, null_values bigint, result string"))
            continue
        stats = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct(F.col(col)).alias("distinct_values"),
            F.count_if(F.col(col).isNull()).alias("null_values"),
            F.coalesce(F.bool_and(F.col(col) == BASE_CURRENCY), F.lit(False)).alias("_only_usd"),
        )
        ok = (F.col("_rows") > 0) & (F.col("null_values") == 0) & (F.col("distinct_values") == 1) & F.col("_only_usd")
        parts.append(stats.select(
            F.lit(n).alias("table_name"), F.lit(True).alias("has_column"),
            F.col("distinct_values").cast("long"), F.col("null_values").cast("long"),
            F.when(ok, "PASS").otherwise("FAIL").alias("result"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violations(df: DataFrame, table: str, checks: list[tuple[str, object]], key: str) -> DataFrame:
    flagged = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.explode(flagged).alias("violation"))


def _duplicate_flag(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` with ``_dup`` true for rows whose ``cols`` value occurs more than once.

    Counts come from a partial aggregate per value joined back on it (NULL
    values never match, so never count as repeats), so a value repeated on a
    large share of the rows is combined map-side instead of filling one task.
    """
    counts = (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
        .select(*cols, F.lit(True).alias("_dup"))
    )
    return df.join(counts, cols, "left").withColumn("_dup", F.coalesce(F.col("_dup"), F.lit(False)))


def _violations_by_key(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One row per key of ``df``, its first column, and violation: repeated keys, and what any row of the key violates.

    A single aggregate finds both, so the table is neither joined nor sorted. NULL keys do not count as repeats.
    """
    key = df.columns[0]
    found = df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"), *[F.bool_or(cond).alias(f"_{name}") for name, cond in checks.items()])
    return _violations(found, table, [("duplicate_key", F.col(key).isNotNull() & (F.col("_copies") > 1)), *[(name, F.col(f"_{name}")) for name in checks]], key)


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking the migrated schema's constraints, one row per (table, row key, violation)."""
    parts = []
    for n in MIGRATED_TABLES:
        if n not in tables:
            continue
        df = tables[n]
        col = CURRENCY_COLUMNS[n]
        checks = {
            "currency_domain": F.col(col).isNotNull() & ~F.col(col).isin(*CURRENCIES),
            "currency_missing": F.col(col).isNull(),
        }
        parts.append(_violations_by_key(df, n, checks if col in df.columns else {}))
    if "exchange_rates" in tables:
        r = tables["exchange_rates"]
        d = _duplicate_flag(_duplicate_flag(r, ["rate_id"]).withColumnRenamed("_dup", "_dup_key"),
                            ["from_currency", "to_currency", "effective_date"])
        required = F.lit(False)
        for c in ("rate_id", "from_currency", "to_currency", "rate", "effective_date"):
            required = required | F.col(c).isNull()
        outside = [F.col(c).isNotNull() & ~F.col(c).isin(*CURRENCIES) for c in ("from_currency", "to_currency")]
        checks = [
            ("currency_domain", outside[0] | outside[1]),
            ("rate_not_positive", F.col("rate") <= 0),
            ("required_missing", required),
            ("duplicate_pair_date", F.col("_dup") & F.col("from_currency").isNotNull() & F.col("to_currency").isNotNull() & F.col("effective_date").isNotNull()),
            ("duplicate_key", F.col("_dup_key") & F.col("rate_id").isNotNull()),
        ]
        parts.append(_violations(d, "exchange_rates", checks, r.columns[0]).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def currency_distribution(credits: DataFrame) -> DataFrame:
    """Count and share (2 dp, half away from zero) of credits per stored currency value, NULL included."""
    counts = credits.groupBy("currency").agg(F.count(F.lit(1)).alias("credit_count"))
    total = credits.agg(F.count(F.lit(1)).alias("_total"))
    return counts.select(
        "currency", F.col("credit_count").cast("long"), rounded_ratio(F.col("credit_count") * 100, total.scalar(), 2).alias("pct")
    )


def currency_health_probe(rates: DataFrame, credits: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: stored rate rows, distinct stored credit currencies, check time."""
    r = rates.agg(F.count(F.lit(1)).cast("long").alias("rate_rows"))
    c = credits.agg(F.count_distinct("currency").cast("long").alias("credit_currencies"))
    return r.select("rate_rows", c.scalar().alias("credit_currencies"), ts_literal(as_of).alias("checked_at"))


# --------------------------------------------------------------------------
# The migration run
# --------------------------------------------------------------------------

REPORT_DDL = (
    "table_name string, rows_before bigint, rows_after bigint, counts_match string, "
    "null_currency_after bigint, published boolean"
)


def migrate_currency(spark: SparkSession, tables: Mapping[str, DataFrame], store_root: str, default: str = BASE_CURRENCY) -> DataFrame:
    """Snapshot, migrate and verify the five tables, then publish all of them in one step.

    If a check fails or the run stops before that step, all five stay as they were.
    Returns one report row per table.  The published tables are read with
    ``SnapshotStore(spark, store_root).read(name)``.
    """
    store = SnapshotStore(spark, store_root)
    before_paths, after_paths = {}, {}
    for n in MIGRATED_TABLES:
        before_paths[n] = store.write(n, tables[n])
    stats = []
    for n in MIGRATED_TABLES:
        original = store.read_path(before_paths[n])
        migrated = backfill_default(original, CURRENCY_COLUMNS[n], default)
        layout = [c for c in LAYOUT[n] if c in migrated.columns]
        ranges = [c for c in CLUSTER[n] if c in migrated.columns]
        after_paths[n] = store.write(n, migrated, publish=False, sort_within=layout or None, cluster_by=ranges or None)
        written = store.read_path(after_paths[n])
        before = original.count()
        after_stats = written.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(CURRENCY_COLUMNS[n]).isNull()).alias("nulls")
        ).collect()[0]
        stats.append((n, int(before), int(after_stats["rows"]), int(after_stats["nulls"])))
    ok = all(b == a and nulls == 0 for _, b, a, nulls in stats)
    if ok:
        store.publish_together(after_paths)
    rows = [(n, b, a, "PASS" if b == a else "FAIL", nulls, ok) for n, b, a, nulls in stats]
    return spark.createDataFrame(rows, REPORT_DDL)


def restore_snapshot(store: SnapshotStore, table: str, snapshot_path: str) -> str:
    """Bring ``table`` back to ``snapshot_path``: copy it into a new snapshot and publish that.

    The copy is checked against the snapshot as a multiset before it is published.
    """
    original = store.read_path(snapshot_path)
    restored_path = store.write(table, original, publish=False)
    restored = store.read_path(restored_path)
    if not (restored.exceptAll(original).isEmpty() and original.exceptAll(restored).isEmpty()):
        raise RuntimeError(f"restored copy of {table} differs from its snapshot")
    store.publish(table, restored_path)
    return restored_path
