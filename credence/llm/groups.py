"""Rows joined to figures of their group, however uneven the groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group with more than this share of all rows is hot. At most 1 / HOT_SHARE groups are.
HOT_SHARE = 1e-3


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Every row with the columns of its group; ``size`` in ``groups`` counts the rows of a group.

    The few hot groups are broadcast, so their rows stay where they are; only rows
    of other groups are shuffled by key. Rows with a null key are lost.
    """
    total = rows.count()
    hot = F.col(size) > HOT_SHARE * total
    large, small = groups.where(hot), groups.where(~hot)
    return rows.join(F.broadcast(large), keys).unionByName(rows.join(F.broadcast(large.select(keys)), keys, "left_anti").join(small, keys))
