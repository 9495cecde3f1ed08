"""As-of lookups keyed by (entity, day) that stay balanced under key skew.

Both temporal matches the jobs need are lookups from a per-entity date to
an aggregate over the entity's events on one side of that date:

* forward as-of: the earliest event at or after a date (first lead after a
  credit is issued);
* backward prefix sums: the total of events strictly before a date, from
  which any half-open window sum follows (invoices inside a credit window).

The naive form joins every probe with every event of its entity, quadratic
per entity.  Here events are first reduced to one row per (entity, day) by a
partial aggregate, probes are reduced to their distinct (entity, day) pairs,
and one running window per entity walks the union.  A window partition then
holds at most two rows per calendar day of the entity, however many raw
rows a hot entity owns, and the answers join back to the probes on the
composite (entity, day) key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def forward_first_per_day(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    day: str,
    value: str,
) -> DataFrame:
    """For each distinct (key, day) of ``probes``: the least ``value`` among events with day >= probe day.

    ``events`` carries (key, day, value) with ``value`` orderable (a struct
    compares field by field).  Returns (key, day, value); probes without an
    event on or after their day get NULL.
    """
    per_day = events.groupBy(key, day).agg(F.min(value).alias("_best"))
    probe_days = probes.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    both = per_day.select(key, day, F.lit(0).alias("_kind"), "_best").unionByName(
        probe_days.select(key, day, F.lit(1).alias("_kind"), F.lit(None).cast(per_day.schema["_best"].dataType).alias("_best"))
    )
    # Walking days downwards, an event day sorts before a probe on the same day,
    # so the probe's running minimum covers every event at or after its day.
    w = (
        Window.partitionBy(key)
        .orderBy(F.col(day).desc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    walked = both.withColumn("_run", F.min("_best").over(w))
    return walked.where(F.col("_kind") == 1).select(key, day, F.col("_run").alias(value))


def prefix_sums_before(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    day: str,
    amount: str,
) -> DataFrame:
    """For each distinct (key, day) of ``probes``: the sum of event ``amount`` with event day < probe day.

    Returns (key, day, sum_before) with 0 where no event precedes the day.
    """
    return prefix_totals_before(probes, events, key, day, [amount]).withColumnRenamed(amount, "sum_before")


def prefix_totals_before(probes: DataFrame, events: DataFrame, key: str, day: str, amounts: Sequence[str]) -> DataFrame:
    """As ``prefix_sums_before`` for several amounts at once; each sum is returned under its amount's name."""
    per_day = events.where(F.col(day).isNotNull()).groupBy(key, day).agg(*[F.sum(a).alias(a) for a in amounts])
    probe_days = probes.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    both = per_day.withColumn("_kind", F.lit(1)).unionByName(probe_days.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    # Walking days upwards, a probe sorts before events on its own day, so its
    # running sum holds only strictly earlier days.
    w = (
        Window.partitionBy(key)
        .orderBy(F.col(day).asc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    walked = both.select(key, day, "_kind", *[F.sum(a).over(w).alias(a) for a in amounts])
    totals = [F.coalesce(F.col(a), F.lit(0)).cast(per_day.schema[a].dataType).alias(a) for a in amounts]
    return walked.where(F.col("_kind") == 0).select(key, day, *totals)
