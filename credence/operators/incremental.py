"""Incremental loading: landing-batch parsing, quarantine, change classification and keyed upserts.

Parquet has no MERGE, and a job cannot overwrite the files it reads.  An
upsert therefore writes the merged table to a fresh snapshot folder through
Spark's commit protocol and hands back that folder only after the write
succeeded, which makes each table write all or nothing.  A batch that
changes nothing writes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.functions.columns import empty_to_null, norm_lower, norm_upper, ts_literal
from credence.sources.schemas import TableSchema

CREDIT_VALUE_COLUMNS = ("seller_id", "amount", "issue_date", "due_date", "status", "currency")
CREDIT_COLUMNS = ("credit_id",) + CREDIT_VALUE_COLUMNS
TEXT_COLUMNS = ("credit_id", "seller_id", "amount", "issue_date", "due_date", "status", "currency")

INTEGER_TEXT = r"^-?[0-9]+$"
AMOUNT_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def parse_amount(text: Column) -> Column:
    return F.when(text.rlike(AMOUNT_TEXT), text.try_cast("decimal(18,2)"))


def parse_date(text: Column) -> Column:
    """A calendar-valid YYYY-MM-DD date, else NULL (month 13 or 30 February fail)."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(text.rlike(DATE_TEXT) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def parse_credit_batch(batch: DataFrame) -> DataFrame:
    """Typed view of the landing batch with every reason a row cannot be loaded.

    Adds ``t_<column>`` typed values, ``reasons`` (sorted distinct array) and
    ``is_bad``.  Text is trimmed and empty text is NULL; the original text
    columns are kept unchanged.
    """
    txt = {c: empty_to_null(c) for c in TEXT_COLUMNS}
    typed = {
        "credit_id": parse_int(txt["credit_id"]),
        "seller_id": parse_int(txt["seller_id"]),
        "amount": parse_amount(txt["amount"]),
        "issue_date": parse_date(txt["issue_date"]),
        "due_date": parse_date(txt["due_date"]),
        "status": F.lower(txt["status"]),
        "currency": F.upper(txt["currency"]),
    }
    checks = [
        ("missing_credit_id", txt["credit_id"].isNull()),
        ("missing_seller_id", txt["seller_id"].isNull()),
        ("missing_amount", txt["amount"].isNull()),
        ("bad_credit_id", txt["credit_id"].isNotNull() & typed["credit_id"].isNull()),
        ("bad_seller_id", txt["seller_id"].isNotNull() & typed["seller_id"].isNull()),
        ("bad_amount", txt["amount"].isNotNull() & typed["amount"].isNull()),
        ("bad_issue_date", txt["issue_date"].isNotNull() & typed["issue_date"].isNull()),
        ("bad_due_date", txt["due_date"].isNotNull() & typed["due_date"].isNull()),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))
    out = batch.select("*", *[v.alias(f"t_{k}") for k, v in typed.items()]).withColumn("reasons", reasons)
    return out.withColumn("is_bad", F.size("reasons") > 0)


def quarantine_credit_updates(batch: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, one per (source_file, line_no), with original text and reasons."""
    parsed = parse_credit_batch(batch).where(F.col("is_bad"))
    return parsed.dropDuplicates(["source_file", "line_no"]).select(
        "source_file", "line_no", *TEXT_COLUMNS, "reasons"
    )


def winning_credit_rows(batch: DataFrame) -> DataFrame:
    """Among good batch rows, the latest row per credit_id by (arrived_at, source_file, line_no).

    Returns credit_id, the six typed values and the winning version
    (arrived_at, source_file, line_no).  A partial aggregate per key, so a
    key repeated across many files costs one combined row per task.
    """
    good = parse_credit_batch(batch).where(~F.col("is_bad"))
    version = F.struct(
        F.col("arrived_at").alias("arrived_at"),
        F.col("source_file").alias("source_file"),
        F.col("line_no").alias("line_no"),
        *[F.col(f"t_{c}").alias(c) for c in CREDIT_VALUE_COLUMNS],
    )
    latest = good.groupBy(F.col("t_credit_id").alias("credit_id")).agg(F.max(version).alias("_v"))
    return latest.select(
        "credit_id",
        *[F.col(f"_v.{c}").alias(c) for c in CREDIT_VALUE_COLUMNS],
        F.col("_v.arrived_at").alias("_arrived_at"),
        F.col("_v.source_file").alias("_source_file"),
        F.col("_v.line_no").alias("_line_no"),
    )


def _stored_normalized(credits: DataFrame) -> DataFrame:
    return credits.select(
        "credit_id",
        F.lit(True).alias("_stored"),
        *[
            (norm_lower(c) if c == "status" else norm_upper(c) if c == "currency" else F.col(c)).alias(f"s_{c}")
            for c in CREDIT_VALUE_COLUMNS
        ],
        *[F.col(c).alias(f"r_{c}") for c in CREDIT_VALUE_COLUMNS],
    )


def classify_credit_changes(winners: DataFrame, credits: DataFrame) -> DataFrame:
    """insert / update / skip per winning credit_id against the stored credits (NULL equals NULL only).

    Stored status and currency are normalised before comparing, amounts
    compare as numbers.  ``_exact`` tells whether the stored text is already
    byte-identical, so a batch of skips alone needs no write.
    """
    j = winners.join(_stored_normalized(credits), "credit_id", "left")
    differs = F.lit(False)
    exact = F.lit(True)
    for c in CREDIT_VALUE_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"s_{c}"))
        exact = exact & F.col(c).eqNullSafe(F.col(f"r_{c}"))
    change = F.when(F.col("_stored").isNull(), "insert").when(differs, "update").otherwise("skip")
    return j.select(
        "credit_id", change.alias("change_type"), *CREDIT_VALUE_COLUMNS,
        F.coalesce(exact, F.lit(False)).alias("_exact"), "_arrived_at", "_source_file", "_line_no",
    )


def needs_write(changes: DataFrame) -> DataFrame:
    """Rows of the classification that make the stored table change."""
    return changes.where((F.col("change_type") != "skip") | ~F.col("_exact"))


# A batch of changed keys up to this size is broadcast, so the stored table is scanned but not shuffled.
BATCH_BROADCAST_MAX_ROWS = 2_000_000


def merge_credits(credits: DataFrame, changes: DataFrame) -> DataFrame:
    """The credits table after the batch: every winning key takes all six batch values
    (NULL included); stored rows without a batch row stay as they are.

    Stored rows meet the batch in a left join (the batch broadcast when its
    size is checked to be bounded), and keys classified as inserts are
    appended; the stored table is never shuffled for a small batch.
    """
    from credence.functions.joins import broadcast_if_bounded

    batch = changes.select(
        "credit_id", "change_type", F.lit(True).alias("_new"), *[F.col(c).alias(f"n_{c}") for c in CREDIT_VALUE_COLUMNS]
    )
    present = broadcast_if_bounded(batch.where(F.col("change_type") != "insert").drop("change_type"), BATCH_BROADCAST_MAX_ROWS)
    kept = credits.select(*CREDIT_COLUMNS).join(present, "credit_id", "left").select(
        "credit_id",
        *[F.when(F.col("_new"), F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in CREDIT_VALUE_COLUMNS],
    )
    inserted = changes.where(F.col("change_type") == "insert").select(*CREDIT_COLUMNS)
    return kept.unionByName(inserted)


def credit_load_summary(batch: DataFrame, changes: DataFrame, run_at="2026-01-01 00:00:00", table_name: str = "credits") -> DataFrame:
    """One row: records, quarantined, inserted, updated, skipped and the run time."""
    parsed = parse_credit_batch(batch)
    counts = parsed.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(F.col("is_bad"), F.struct("source_file", "line_no"))).alias("quarantined"),
    )
    kinds = changes.agg(
        F.count_if(F.col("change_type") == "insert").alias("inserted"),
        F.count_if(F.col("change_type") == "update").alias("updated"),
        F.count_if(F.col("change_type") == "skip").alias("skipped"),
    )
    k = kinds.select(F.struct("inserted", "updated", "skipped")).scalar()
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("records").cast("long"),
        F.col("quarantined").cast("long"),
        *[k.getField(c).cast("long").alias(c) for c in ("inserted", "updated", "skipped")],
        ts_literal(run_at).alias("timestamp_utc"),
    )


def upsert_credit_batch(spark, batch: DataFrame, credits: DataFrame, out_dir: str, run_at="2026-01-01 00:00:00") -> dict:
    """Merge the batch into credits, writing a new snapshot only when something changed.

    The classified change set is staged once under ``<out_dir>/_changes``;
    from it, ``<out_dir>/quarantine`` (bad rows), ``<out_dir>/snapshot`` (the
    merged table, when changed) and ``<out_dir>/summary`` (JSON lines) are
    written concurrently.  Returns the paths, with ``table`` naming the merged
    snapshot or None when the stored table stays as it is.
    """
    import os
    from concurrent.futures import ThreadPoolExecutor

    changes_path = os.path.join(out_dir, "_changes")
    classify_credit_changes(winning_credit_rows(batch), credits).write.mode("overwrite").parquet(changes_path)
    stored_changes = spark.read.parquet(changes_path)
    paths = {
        "changes": changes_path,
        "quarantine": os.path.join(out_dir, "quarantine"),
        "summary": os.path.join(out_dir, "summary"),
        "table": None,
    }

    def write_snapshot():
        if needs_write(stored_changes).limit(1).count():
            snapshot = os.path.join(out_dir, "snapshot")
            merge_credits(credits, stored_changes).write.mode("overwrite").parquet(snapshot)
            paths["table"] = snapshot

    tasks = [
        lambda: quarantine_credit_updates(batch).write.mode("overwrite").parquet(paths["quarantine"]),
        lambda: credit_load_summary(batch, stored_changes, run_at).write.mode("overwrite").json(paths["summary"]),
        write_snapshot,
    ]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()
    return paths


# --------------------------------------------------------------------------
# Referential warnings and keyless tables
# --------------------------------------------------------------------------

FACT_TABLES_WITH_SELLER = ("credits", "leads", "invoices", "wallet_transactions")


def unknown_parent_keys(batch: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None, sample: int = 5) -> tuple[DataFrame, DataFrame]:
    """Distinct non-NULL ``key`` values of ``batch`` that no ``parent`` row carries.

    Returns (one-row count frame ``unknown_count``, the ``sample`` smallest
    unknown keys as ``key``).  The sample is a distributed top-k; nothing but
    those few keys leaves the executors.
    """
    parent_key = parent_key or key
    known = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    unknown = batch.select(key).where(F.col(key).isNotNull()).distinct().join(known, key, "left_anti")
    count = unknown.agg(F.count(F.lit(1)).cast("long").alias("unknown_count"))
    return count, unknown.orderBy(key).limit(sample)


def unknown_seller_keys(tables: Mapping[str, DataFrame], sample: int = 5) -> DataFrame:
    """Per fact table: distinct non-NULL seller ids missing from sellers, and the smallest few."""
    counts, samples = [], []
    for name in FACT_TABLES_WITH_SELLER:
        count, few = unknown_parent_keys(tables[name], tables["sellers"], "seller_id", sample=sample)
        counts.append(count.select(F.lit(name).alias("table_name"), "unknown_count"))
        samples.append(few.select(F.lit(name).alias("table_name"), "seller_id"))
    count_df = counts[0]
    for c in counts[1:]:
        count_df = count_df.unionByName(c)
    sample_df = samples[0]
    for x in samples[1:]:
        sample_df = sample_df.unionByName(x)
    # At most ``sample`` ids per table reach this grouping.
    grouped = sample_df.groupBy("table_name").agg(F.array_sort(F.collect_list("seller_id")).alias("sample_ids"))
    empty_ids = F.array().cast("array<bigint>")
    return count_df.join(F.broadcast(grouped), "table_name", "left").select(
        "table_name", "unknown_count", F.coalesce(F.col("sample_ids"), empty_ids).alias("sample_ids")
    )


# Composite keys of the tables without a natural key, with the normalisation applied to each part.
KEYLESS_KEYS = {
    "invoice_items": ("invoice_id", "item_type"),
    "credit_histories": ("credit_id", "changed_at", "status"),
    "credit_chat": ("credit_id", "user_id", "message_time"),
}
NORMALIZED_KEY_PARTS = {("invoice_items", "item_type"), ("credit_histories", "status")}


def _key_columns(table: str) -> list[Column]:
    return [
        (norm_lower(c) if (table, c) in NORMALIZED_KEY_PARTS else F.col(c)).alias(f"_k{i}")
        for i, c in enumerate(KEYLESS_KEYS[table])
    ]


def keyless_duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per keyless table: rows, distinct rows, exact repeats and keys carried by differing rows."""
    parts = []
    for name in KEYLESS_KEYS:
        df = tables[name]
        distinct_rows = df.distinct()
        per_key = distinct_rows.groupBy(*_key_columns(name)).agg(F.count(F.lit(1)).alias("_variants"))
        total = df.agg(F.count(F.lit(1)).alias("total_rows"))
        dcount = distinct_rows.agg(F.count(F.lit(1)).alias("distinct_rows"))
        conflicts = per_key.agg(F.count_if(F.col("_variants") >= 2).alias("conflicting_keys"))
        parts.append(
            total.select(F.lit(name).alias("table_name"), "total_rows", dcount.scalar().alias("distinct_rows"), conflicts.scalar().alias("conflicting_keys")).select(
                "table_name",
                F.col("total_rows").cast("long"),
                F.col("distinct_rows").cast("long"),
                (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
                F.col("conflicting_keys").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Keyed load of one table
# --------------------------------------------------------------------------

def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a whole row. Hashing passes over NULL, so which values are NULL is hashed as well."""
    return F.xxhash64(*columns, F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns]))


def classify_keys(rows: DataFrame, stored: DataFrame | None, schema: TableSchema) -> DataFrame:
    """Each key of ``rows`` with its ``kind``: insert, update or skip against the stored table, or conflict; the other stored keys are of kind keep.

    ``repeated`` marks keys of several rows. Exact repeats of a row count once; a key that differing rows carry is a
    conflict. NULL equals only NULL. Rows are compared by their hashes, so only these and the keys are shuffled, and a hot
    key is combined before that.
    """
    key, row = list(schema.key), row_hash(schema.columns)
    keys = rows.select(*key, row.alias("row")).groupBy(*key).agg(F.min("row").alias("row"), F.max("row").alias("last"), (F.count("*") > 1).alias("repeated"))
    kind = F.when(F.col("row") != F.col("last"), "conflict")
    if stored is None:
        return keys.select(*key, kind.otherwise("insert").alias("kind"), "repeated")
    joined = keys.join(stored.select(*key, row.alias("was")), key, "full")
    kind = kind.when(F.col("row").isNull(), "keep").when(F.col("was").isNull(), "insert").when(F.col("was") == F.col("row"), "skip").otherwise("update")
    return joined.select(*key, kind.alias("kind"), F.coalesce("repeated", F.lit(False)).alias("repeated"))


def one_row_per_key(rows: DataFrame, repeated: DataFrame, conflicts: DataFrame | None, schema: TableSchema) -> DataFrame:
    """``rows`` with exact repeats once and without the keys of ``conflicts``; ``repeated`` has every key of several rows."""
    key = list(schema.key)
    copies = rows.join(repeated, key, "left_semi")
    if conflicts is not None:
        copies = copies.join(conflicts, key, "left_anti")
    return rows.join(repeated, key, "left_anti").select(*schema.columns).unionByName(copies.select(*schema.columns).dropDuplicates(key))
