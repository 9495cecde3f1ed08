"""Streaming form of the credit batch merge.

Landing files are read as a file stream, one file per micro-batch.  The rows
of a micro-batch that win by the batch-merge rules are appended to a table of
changes, so what is written follows the file and not the size of credits.  Each
change has the version ``(arrived_at, source_file, line_no)`` of its landing row.
Readers apply the newest change of each credit to the stored credits; once the
changes have grown to a share of these, they are merged into them.  Redelivering a
file, replaying a micro-batch after a crash or applying files out of order
therefore never changes the final table, which equals the batch merge over
all files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from credence.functions.joins import broadcast_if_bounded
from credence.operators import incremental as E
from credence.sources.schemas import CREDIT_UPDATES_DDL
from credence.sources.store import MAX_FOLDERS, SnapshotStore

VERSION_COLUMNS = ("_arrived_at", "_source_file", "_line_no")
STATE_TABLE = "credits"
CHANGES_TABLE = "credit-changes"
# Changes are merged into the credits when they have this share of their rows, looked at whenever the folders are full.
MERGE_SHARE = 0.25


def _version(prefix: str = "") -> "F.Column":
    return F.struct(*[F.col(f"{prefix}{c}") for c in VERSION_COLUMNS])


def initial_state(credits: DataFrame) -> DataFrame:
    """Stored credits with an empty version: any landing row is newer."""
    return credits.select(
        *E.CREDIT_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("_arrived_at"),
        F.lit(None).cast("string").alias("_source_file"),
        F.lit(None).cast("long").alias("_line_no"),
    )


# Changed credits up to this number are broadcast against the state.
INCOMING_BROADCAST_MAX_ROWS = 2_000_000


def apply_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The state with the six values of each credit's newest change, where that is newer than the stored row.

    The changes are few next to the state: they are broadcast (after a size check),
    the state is scanned for the keys it shares with them, and keys new
    to the state are appended, so the state itself is never shuffled.  Applying
    changes that the state has already alters nothing.
    """
    newest = changes.groupBy("credit_id").agg(F.max(F.struct(*VERSION_COLUMNS, *E.CREDIT_VALUE_COLUMNS)).alias("_newest"))
    winners = newest.select("credit_id", "_newest.*")
    incoming = broadcast_if_bounded(
        winners.select(
            "credit_id", F.lit(True).alias("_in"), *[F.col(c).alias(f"n_{c}") for c in E.CREDIT_VALUE_COLUMNS],
            *[F.col(c).alias(f"n{c}") for c in VERSION_COLUMNS],
        ),
        INCOMING_BROADCAST_MAX_ROWS,
    )
    j = state.join(incoming, "credit_id", "left")
    newer = F.col("_in") & (F.col("_arrived_at").isNull() & F.col("_source_file").isNull() | (_version("n") > _version()))
    take = F.coalesce(newer, F.lit(False))
    kept = j.select(
        "credit_id",
        *[F.when(take, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in E.CREDIT_VALUE_COLUMNS],
        *[F.when(take, F.col(f"n{c}")).otherwise(F.col(c)).alias(c) for c in VERSION_COLUMNS],
    )
    shared = state.select("credit_id").join(incoming.select("credit_id"), "credit_id", "left_semi")
    new_keys = winners.join(shared, "credit_id", "left_anti").select(
        "credit_id", *E.CREDIT_VALUE_COLUMNS, *VERSION_COLUMNS
    )
    return kept.unionByName(new_keys)


def _process(spark: SparkSession, state_root: str, credits_path: str):
    store = SnapshotStore(spark, state_root)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        if store.current(STATE_TABLE) is None:
            store.write(STATE_TABLE, initial_state(spark.read.parquet(credits_path)))
        quarantine = os.path.join(state_root, "quarantine", f"batch-{batch_id:06d}")
        E.quarantine_credit_updates(batch_df).write.mode("overwrite").parquet(quarantine)
        winners = E.winning_credit_rows(batch_df).select("credit_id", *E.CREDIT_VALUE_COLUMNS, *VERSION_COLUMNS)
        folders = (store.current(CHANGES_TABLE) or "").splitlines()
        if len(folders) >= MAX_FOLDERS and store.read(CHANGES_TABLE).count() >= MERGE_SHARE * store.read(STATE_TABLE).count():
            merged = store.write(STATE_TABLE, _current_state(store), publish=False, sort_within=["credit_id"])
            store.publish_together({STATE_TABLE: merged, CHANGES_TABLE: store.write(CHANGES_TABLE, winners, publish=False)})
        else:
            store.append(CHANGES_TABLE, winners)

    return handle


def _current_state(store: SnapshotStore) -> DataFrame:
    state, changes = store.read(STATE_TABLE), store.read(CHANGES_TABLE)
    return state if changes is None else apply_changes(state, changes)


def run_credit_upsert_stream(
    spark: SparkSession,
    landing_dir: str,
    credits_path: str,
    state_root: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    fmt: str = "parquet",
) -> None:
    """Process every landing file available now, then stop (progress kept in ``checkpoint_dir``).

    Landing files are Parquet, or CSV with a header (``fmt="csv"``); either
    way they are read with the declared text schema of the landing batch.
    """
    schema = StructType.fromDDL(CREDIT_UPDATES_DDL)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        stream = reader.option("header", True).option("escape", '"').csv(landing_dir)
    elif fmt == "parquet":
        stream = reader.parquet(landing_dir)
    else:
        raise ValueError(f"unsupported landing format {fmt}")
    query = (
        stream.writeStream.foreachBatch(_process(spark, state_root, credits_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_credits(spark: SparkSession, state_root: str) -> DataFrame:
    """The credits table as the stream left it."""
    return _current_state(SnapshotStore(spark, state_root)).select(*E.CREDIT_COLUMNS)
