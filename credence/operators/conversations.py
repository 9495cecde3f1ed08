"""Credit conversation activity from the chat log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.columns import norm_lower


def credit_chat_activity(chat: DataFrame) -> DataFrame:
    """Per credit conversation: messages, participants, first and last message and the first
    agent reply delay in whole minutes (earliest seller message to the earliest agent message
    at or after it).

    Exact repeated rows count once.  Two aggregates keyed by credit_id and one
    join on it; no conversation is gathered into a single task.
    """
    rows = chat.distinct().withColumn("_role", norm_lower("role"))
    per = rows.groupBy("credit_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("participants"),
        F.min("message_time").alias("first_message_at"),
        F.max("message_time").alias("last_message_at"),
        F.min(F.when(F.col("_role") == "seller", F.col("message_time"))).alias("_first_seller"),
    )
    agents = rows.where((F.col("_role") == "agent") & F.col("message_time").isNotNull()).select(
        "credit_id", F.col("message_time").alias("_agent_at")
    )
    starts = per.where(F.col("_first_seller").isNotNull()).select("credit_id", "_first_seller")
    replies = (
        agents.join(starts, "credit_id")
        .where(F.col("_agent_at") >= F.col("_first_seller"))
        .groupBy("credit_id")
        .agg(F.min("_agent_at").alias("_reply_at"))
    )
    out = per.join(replies, "credit_id", "left")
    # Whole minutes between two zone-free timestamps; never negative here, so truncation rounds down.
    minutes = F.timestamp_diff("MINUTE", F.col("_first_seller"), F.col("_reply_at"))
    return out.select(
        "credit_id",
        F.col("messages").cast("long"),
        F.col("participants").cast("long"),
        "first_message_at",
        "last_message_at",
        minutes.cast("long").alias("first_reply_minutes"),
    )
