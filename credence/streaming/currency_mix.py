"""Credits per currency over seven-day windows sliding daily, kept current as credits arrive.

The window counts live in the streaming query's state store (checkpointed),
so a restart resumes without counting a credit twice.

* Without a lateness bound every window stays open: each micro-batch emits
  the windows it changed (update mode) and they replace their previous
  counts in the result table, written as a new snapshot per batch.
* With a lateness bound the watermark closes windows; closed windows are
  appended once to a Parquet table (append mode), whose sink log makes the
  append exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import norm_currency
from credence.sources.schemas import TABLE_SCHEMAS
from credence.sources.store import SnapshotStore

RESULT_TABLE = "currency_mix"
RESULT_COLUMNS = ("window_start", "window_end", "currency", "credit_count")


def _day_instant(c: str) -> "F.Column":
    """The UTC-midnight instant of a date, whatever the session time zone (watermarks need TIMESTAMP)."""
    return F.timestamp_seconds(F.unix_date(F.col(c)).cast("long") * 86400)


def _instant_day(c) -> "F.Column":
    """The date of a UTC-midnight instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def windowed_counts(credits: DataFrame, lateness: str | None = None, window_days: int = 7) -> DataFrame:
    """Credit counts per (sliding window, currency); works on a batch or a streaming frame.

    Windows are [d, d + window_days) for every day d; event time is the issue
    date, taken as its UTC-midnight instant so day boundaries never depend
    on the session time zone.
    """
    events = credits.select(_day_instant("issue_date").alias("_event_time"), norm_currency("currency").alias("currency")).where(
        F.col("_event_time").isNotNull()
    )
    if lateness is not None:
        events = events.withWatermark("_event_time", lateness)
    grouped = events.groupBy(F.window("_event_time", f"{window_days} days", "1 day"), "currency").agg(
        F.count(F.lit(1)).alias("credit_count")
    )
    return grouped.select(
        _instant_day(F.col("window.start")).alias("window_start"),
        _instant_day(F.col("window.end")).alias("window_end"),
        "currency",
        F.col("credit_count").cast("long"),
    )


def _merge_updates(spark: SparkSession, result_root: str):
    store = SnapshotStore(spark, result_root)

    def handle(updates: DataFrame, batch_id: int) -> None:
        current = store.read(RESULT_TABLE)
        fresh = updates.select(*RESULT_COLUMNS)
        merged = fresh if current is None else current.join(fresh.select("window_start", "currency"), ["window_start", "currency"], "left_anti").unionByName(fresh)
        store.write(RESULT_TABLE, merged)

    return handle


def run_currency_mix_stream(
    spark: SparkSession,
    landing_dir: str,
    result_root: str,
    checkpoint_dir: str,
    lateness: str | None = None,
    files_per_batch: int = 1,
) -> None:
    """Count every credit file available now into the result table, then stop."""
    schema = TABLE_SCHEMAS["credits"].struct
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    counts = windowed_counts(stream, lateness)
    if lateness is None:
        writer = counts.writeStream.outputMode("update").foreachBatch(_merge_updates(spark, result_root))
    else:
        writer = counts.writeStream.outputMode("append").format("parquet").option("path", os.path.join(result_root, "closed"))
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def current_counts(spark: SparkSession, result_root: str, lateness: str | None = None) -> DataFrame:
    """The result table as the stream left it."""
    if lateness is None:
        df = SnapshotStore(spark, result_root).read(RESULT_TABLE)
        if df is None:
            return spark.createDataFrame([], "window_start date, window_end date, currency string, credit_count bigint")
        return df.select(*RESULT_COLUMNS)
    return spark.read.parquet(os.path.join(result_root, "closed")).select(*RESULT_COLUMNS)
