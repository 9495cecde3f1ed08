"""Hard negatives of labelled vectors, from full exact scores by the method of Four Russians.

Components become integers, and eight of them form a group. For each anchor a table
holds the sums of all 256 subsets of a group. A candidate's components are packed by bit
planes, so that one byte says which components of a group have a bit set; it is the index
into the table. A score is the sum of these entries over groups and planes, each
plane doubled once more than the plane below: no multiplication of components is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.storage import stored

# Components are multiplied by this and rounded down.
SCALE = 256
# Larger components would overflow a 64-bit score.
LARGEST = 65_536
# Candidates and anchors that one task scores against each other at a time.
CANDIDATES = 8192
ANCHORS = 2048
# Anchors whose tables are looked up together.
TABLES = 64


def hard_negatives(
    vectors: DataFrame, anchors: str, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
) -> DataFrame:
    """For each anchor and each of its ``positives``, the best ``negatives`` whose score is ``least`` to ``most`` percent of the positive's.

    ``anchors`` is the SQL condition for anchors; they are compared with all rows. Positives are the
    best other rows of the anchor's label, negatives rows of other labels. Higher scores come first, ties by the
    smaller id. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score; an anchor
    without positives or fitting negatives has no row.

    Rows without id or label take no part, nor do null vectors and those with a component that is null, not finite
    or ``LARGEST`` and more. Shorter vectors count as zero beyond their end. Repeated rows count each
    by itself, but rows with the anchor's id are neither positives nor negatives of it. Other columns are not used.
    """
    rows = vectors.select(
        F.col(id).alias("id"), F.col(label).alias("label"), F.coalesce(F.expr(anchors), F.lit(False)).alias("anchor"),
        F.col(vector).cast("array<double>").alias("vector"),
    ).where(f"id is not null and label is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < {LARGEST})")
    rows = stored(rows.select(
        F.monotonically_increasing_id().alias("row"), "id", "label", "anchor",
        F.expr(f"transform(vector, x -> int(floor({SCALE} * x)))").alias("vector"),
    ), "integer-vectors")
    asked = rows.where("anchor").select("row", "id", "label", "vector")

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    alike = _score(asked, rows, lambda one, all: _best_alike(one, all, positives), f"row long, id {kinds['id']}, score long")
    first = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    goals = alike.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    goals = stored(asked.join(goals.groupBy("row").agg(F.collect_list(F.struct("place", "id", "score")).alias("goals")), "row"), "positives")

    others = _score(goals, rows, lambda one, all: _best_between(one, all, negatives, least, most), f"row long, place int, id {kinds['id']}, score long")
    first = Window.partitionBy("row", "place").orderBy(F.desc("score"), "id")
    ranked = others.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    named = goals.select("row", F.col("id").alias("anchor_id"), F.explode("goals").alias("goal"))
    named = named.select("row", "anchor_id", F.col("goal.place").alias("place"), F.col("goal.id").alias("positive_id"), F.col("goal.score").alias("positive_score"))
    found = ranked.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(named, ["row", "place"])
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _score(asked: DataFrame, rows: DataFrame, choose, schema: str) -> DataFrame:
    """``choose`` applied to every block of anchors with every block of rows."""
    shares, sections = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, CANDIDATES), (asked, ANCHORS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    some = lambda n: F.pmod("row", F.lit(n)).cast("int")
    left = asked.withColumns({"section": some(sections)}).withColumn("share", every(shares))
    right = rows.select("id", "label", "vector", some(shares).alias("share")).withColumn("section", every(sections))
    return left.groupBy("share", "section").cogroup(right.groupBy("share", "section")).applyInArrow(choose, schema)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """One row of integers per vector, filled with zeros to a multiple of eight columns."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), -(-max(8, sizes.max(initial=0)) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight columns: (group, subset, anchor), bit k of the subset standing for column k."""
    grouped = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((grouped.shape[0], 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + grouped[:, k : k + 1]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bits of the two's complement of ``rows``, eight columns to a byte: (plane, group, row), the highest plane being the sign."""
    planes = int(np.abs(rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((rows >> k) & 1 == 1, axis=1, bitorder="little").T for k in range(planes)])


def scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each anchor in turn its exact inner products with all ``rows``."""
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, rows))
    planes = bit_planes(rows)
    largest = 4 * width * int(np.abs(anchors).max(initial=0)) << len(planes)
    for start in range(0, len(anchors), TABLES):
        sums = subset_sums(anchors[start : start + TABLES].astype(np.int32 if largest < 1 << 31 else np.int64))
        total = np.zeros((len(rows), sums.shape[2]), sums.dtype)
        for k in reversed(range(len(planes))):
            total *= 2
            for table, index in zip(sums, planes[k]):
                if k == len(planes) - 1:
                    total -= table[index]
                else:
                    total += table[index]
        yield from np.ascontiguousarray(total.T)


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    if len(score) > k:
        bound = np.partition(score, len(score) - k)[len(score) - k]
        above, level = np.flatnonzero(score > bound), np.flatnonzero(score == bound)
        level = level[np.argsort(ids[level], kind="stable")] if len(level) > k - len(above) else level
        places = np.concatenate([above, level[: k - len(above)]])
    else:
        places = np.arange(len(score))
    return places[np.lexsort((ids[places], -score[places]))]


def _blocks(one: pa.Table, all: pa.Table) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Each anchor with the ids of all rows but its own, its scores with them, and whether they have its label."""
    ids, labels = (all.column(c).to_numpy() for c in ("id", "label"))
    details = one.drop_columns("vector").to_pylist()
    for anchor, score in zip(details, scores(_matrix(one.column("vector")), _matrix(all.column("vector")))):
        other = ids != anchor["id"]
        yield anchor, ids[other], score[other].astype(np.int64), (labels == anchor["label"])[other]


def _best_alike(one: pa.Table, all: pa.Table, k: int) -> pa.Table:
    found = []
    for anchor, ids, score, alike in _blocks(one, all) if len(one) and len(all) else ():
        ids, score = ids[alike], score[alike]
        found += [(anchor["row"], ids[i], score[i]) for i in _best(score, ids, k)]
    return _table(found, [("row", pa.int64()), ("id", all.schema.field("id").type), ("score", pa.int64())])


def _best_between(one: pa.Table, all: pa.Table, k: int, least: int, most: int) -> pa.Table:
    found = []
    for anchor, ids, score, alike in _blocks(one, all) if len(one) and len(all) else ():
        ids, score = ids[~alike], score[~alike]
        for goal in anchor["goals"]:
            fits = np.flatnonzero((100 * score >= least * goal["score"]) & (100 * score <= most * goal["score"]))
            found += [(anchor["row"], goal["place"], ids[i], score[i]) for i in fits[_best(score[fits], ids[fits], k)]]
    return _table(found, [("row", pa.int64()), ("place", pa.int32()), ("id", all.schema.field("id").type), ("score", pa.int64())])


def _table(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table([pa.array(list(c), kind) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])
