"""Order statistics and row numbering without a single-partition step.

Spark's exact ``percentile`` merges every distinct value into one buffer, and
a window without ``partitionBy`` pulls all rows into one task.  Both stop
scaling once the input outgrows one executor.  The helpers here keep the
work distributed:

* ``exact_percentiles`` counts values in ranges and narrows the ranges that hold
  the wanted positions, so nothing is sorted.
* ``stored_row_ids`` numbers rows by file and place in the file.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts into which a range of values is divided at a time.
RANGE_PARTS = 4096
# Larger values do not count: the width of their range would not be finite.
LARGEST_VALUE = 1e300


def exact_percentiles(df: DataFrame, column: str, probabilities: Sequence[float]) -> DataFrame:
    """One row with ``p0, p1, ...``: linearly interpolated percentiles of ``column``.

    Position ``p x (n - 1)`` of the sorted values, counting from 0, interpolated
    between its two neighbours.  NULL, NaN and infinite values do not count.  All
    columns are DOUBLE; with no values they are NULL.

    ``df`` is read once for its bounds and once for each narrowing (two or three for amounts
    of money, six at most for doubles of any kind), so a costly frame should be materialised before.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.abs("v") <= LARGEST_VALUE)
    count, least, most = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    places = [p * (count - 1) for p in probabilities] if count else []
    at = values_at(values, {f(place) for place in places for f in (math.floor, math.ceil)}, least, most)
    row = [at[math.floor(x)] + (at[math.ceil(x)] - at[math.floor(x)]) * (x - math.floor(x)) for x in places]
    schema = ", ".join(f"p{i} double" for i in range(len(probabilities)))
    return df.sparkSession.createDataFrame([tuple(row or [None] * len(probabilities))], schema)


def values_at(values: DataFrame, positions: set[int], least: float, most: float) -> dict[int, float]:
    """The values at ``positions`` of the sorted column ``v``, which lies between ``least`` and ``most``.

    Each pass counts the values in equal parts of every range that holds a wanted position and goes on
    with the parts that hold one, until a part has a single value, however many rows share it.
    """
    found: dict[int, float] = {}
    ranges = [(least, most, 0, positions)] if positions else []  # bounds, position of the first value, wanted positions
    while ranges:
        found |= {position: low for low, high, _, wanted in ranges if low == high for position in wanted}
        ranges = [r for r in ranges if r[0] < r[1]]
        if not ranges:
            break
        part = F.lit(None).cast("int")
        for i, (low, high, _, _) in enumerate(ranges):
            inside = F.least(F.floor((F.col("v") - low) / (high - low) * RANGE_PARTS), F.lit(RANGE_PARTS - 1))
            part = F.when(F.col("v").between(low, high), inside.cast("int") + i * RANGE_PARTS).otherwise(part)
        counted = values.select("v", part.alias("part")).where("part is not null").groupBy("part")
        parts = sorted(counted.agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect())
        narrower = []
        for i, (_, _, first, wanted) in enumerate(ranges):
            for _, n, low, high in (p for p in parts if p.part // RANGE_PARTS == i):
                if here := {position for position in wanted if first <= position < first + n}:
                    narrower.append((low, high, first, here))
                first += n
        ranges = narrower
    return found


def stored_row_ids(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Number the rows of a frame read straight from files 1..n, by file path and place in the file.

    The ids do not depend on how a run splits the files among its tasks.
    """
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(offsets, "_file").withColumn(id_col, (F.col("_offset") + F.col("_place") + 1).cast("long"))
    return numbered.select(id_col, *df.columns)
