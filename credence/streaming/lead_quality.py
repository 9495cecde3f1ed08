"""Continuous lead checks: unknown sellers and creation before signup.

Arriving lead files are joined with the static sellers table (a stream-static
join, so no streaming state is kept and late leads are checked like any
other).  Issue rows are appended to a Parquet table; the file sink's commit
log and the checkpoint make the append exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.functions.columns import text_or_null
from credence.sources.schemas import TABLE_SCHEMAS


def lead_issues(leads: DataFrame, sellers: DataFrame) -> DataFrame:
    """Issue rows of the orphan-lead and lead-before-signup rules; batch or streaming ``leads``."""
    s = sellers.select(F.col("seller_id").alias("_sid"), "signup_date", F.lit(True).alias("_known"))
    j = leads.join(s, leads["seller_id"] == s["_sid"], "left")
    orphan = F.col("_known").isNull()
    early = F.col("_known") & (F.col("created_at") < F.col("signup_date").cast("timestamp_ntz"))
    orphans = j.where(orphan).select(
        F.lit("leads").alias("entity"), F.lit("invalid_seller_id").alias("issue"), F.col("lead_id").cast("string").alias("id"),
        F.lit("Critical").alias("severity"),
        F.concat(F.lit("seller_id "), text_or_null("seller_id"), F.lit(" not found in sellers")).alias("detail"),
    )
    earlies = j.where(F.coalesce(early, F.lit(False))).select(
        F.lit("leads").alias("entity"), F.lit("lead_before_signup").alias("issue"), F.col("lead_id").cast("string").alias("id"),
        F.lit("Warning").alias("severity"),
        F.concat(F.lit("created "), F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"), F.lit(" before signup "), F.col("signup_date").cast("string")).alias("detail"),
    )
    return orphans.unionByName(earlies)


def run_lead_quality_stream(
    spark: SparkSession,
    landing_dir: str,
    sellers: DataFrame,
    issues_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> None:
    """Check every lead file available now and append its issue rows to ``issues_dir``."""
    stream = spark.readStream.schema(TABLE_SCHEMAS["leads"].struct).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    query = (
        lead_issues(stream, sellers)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", issues_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_issues(spark: SparkSession, issues_dir: str) -> DataFrame:
    """The issue rows the stream has appended so far."""
    return spark.read.parquet(issues_dir).select("entity", "issue", "id", "severity", "detail")
