"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes the few filters that are closest to it.
Directions form product codes: one short random vector for each half of the
coordinates, in every combination, so that the closest ones are found from the
best of each half without visiting all of them. Several codes, each in coordinates
of its own, give a pair further chances to meet. Close vectors pass common filters
with high probability, so only vectors that share a filter are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.components import connected_components
from credence.llm.storage import stored

# Vectors of one filter that a task compares with as many others at a time.
BLOCK = 256
# Unrelated vectors expected in a filter.
OCCUPANCY = 30
# Filters that a vector passes in each table.
CLOSEST = 4
# Above so many tables, larger filters are used instead.
MAX_TABLES = 32
# Vectors whose filters are found at a time.
ROWS = 500


@dataclass(frozen=True)
class CapCode:
    """Filter directions as ``tables`` product codes over two blocks of ``codewords`` short vectors each."""

    codewords: int
    tables: int

    @classmethod
    def sized(cls, n_vectors: int, similarity: float, size: int, missed: float = 1e-4) -> CapCode:
        """Filters that hold about ``OCCUPANCY`` of ``n_vectors`` unrelated vectors of ``size`` components, in so many
        tables that a pair at ``similarity`` shares none with probability ``missed`` at most.

        Tables are independent, so the chance of one decides. It is measured on random pairs, because the
        directions of a product code are not independent and short blocks are far from normal scores.
        """
        codewords = max(2, math.ceil(math.sqrt(n_vectors * CLOSEST / OCCUPANCY)))
        while True:
            apart = cls(codewords, 1).chance_apart(similarity, size)
            tables = math.ceil(math.log(missed) / math.log(apart)) if apart < 1 else MAX_TABLES + 1
            # With two codewords a vector passes every filter, and one table is enough.
            if codewords == 2 or tables <= MAX_TABLES:
                return cls(codewords, 1 if codewords == 2 else tables)
            codewords = max(2, codewords // 2)

    def chance_apart(self, similarity: float, size: int, codes: int = 8) -> float:
        """Chance that a pair at ``similarity`` shares no filter of one table, two standard errors added."""
        rng = np.random.default_rng(size)
        apart = 0
        for table in range(codes):
            one, other = rng.standard_normal((2, ROWS, size))
            one /= np.linalg.norm(one, axis=1, keepdims=True)
            other -= (other * one).sum(axis=1, keepdims=True) * one
            other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
            other = similarity * one + math.sqrt(max(0.0, 1 - similarity**2)) * other
            shared = self._closest(one, table)[:, :, None] == self._closest(other, table)[:, None, :]
            apart += int((~shared.any(axis=(1, 2))).sum())
        return (apart + 1 + 2 * math.sqrt(apart + 1)) / (codes * ROWS)

    def filters(self, vectors: np.ndarray) -> np.ndarray:
        """Numbers of the filters that each unit vector passes, one row per vector."""
        return np.concatenate([self._closest(vectors, table) * self.tables + table for table in range(self.tables)], axis=1)

    def _closest(self, vectors: np.ndarray, table: int) -> np.ndarray:
        rotation, codes = _code(vectors.shape[1], self.codewords, 2, table)
        scores = [part @ code.T for part, code in zip(np.array_split(vectors @ rotation, 2, axis=1), codes)]
        # The best sums are made of the best of each block.
        words = [_largest(s) for s in scores]
        left, right = (np.take_along_axis(s, w, axis=1) for s, w in zip(scores, words))
        sums = (left[:, :, None] + right[:, None, :]).reshape(len(vectors), -1)
        numbers = (words[0][:, :, None] * self.codewords + words[1][:, None, :]).reshape(len(vectors), -1)
        return np.take_along_axis(numbers, _largest(sums), axis=1)


def _largest(scores: np.ndarray) -> np.ndarray:
    """Columns of the ``CLOSEST`` largest scores of each row, or all if there are fewer."""
    return np.argpartition(-scores, min(CLOSEST, scores.shape[1]) - 1, axis=1)[:, :CLOSEST]


@cache
def _code(size: int, codewords: int, blocks: int, seed: int) -> tuple[np.ndarray, list[np.ndarray]]:
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    codes = []
    for columns in np.array_split(np.arange(size), blocks):
        code = rng.standard_normal((codewords, len(columns)))
        length = np.linalg.norm(code, axis=1, keepdims=True)
        codes.append(code / np.where(length > 0, length, 1) * math.sqrt(len(columns) / size))
    return rotation, codes


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector as doubles of length 1; None for one that is null, zero or not finite throughout."""
    out: list[np.ndarray | None] = []
    for value in column:
        vector = np.array(value.as_py() or [], dtype=np.float64)
        largest = np.abs(vector).max(initial=0.0)
        out.append(vector / largest / np.linalg.norm(vector / largest) if largest > 0 and np.isfinite(vector).all() else None)
    return out


def _as_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = pa.array([None if v is None else v.tobytes() for v in unit_vectors(batch.column("vector"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), vectors], ["id", "vector"])


def _stack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _memberships(codes: dict[int, CapCode]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector").to_pylist()])
            for size in np.unique(sizes):
                for rows in np.array_split(np.flatnonzero(sizes == size), math.ceil((sizes == size).sum() / ROWS)):
                    part = batch.take(pa.array(rows))
                    numbers = codes[int(size)].filters(_stack(part.column("vector")))
                    offsets = np.arange(len(part) + 1, dtype=np.int32) * numbers.shape[1]
                    # Vectors of another length never meet: the length is part of the filter's number.
                    lists = pa.ListArray.from_arrays(offsets, pa.array(numbers.ravel() + (int(size) << 48)))
                    yield pa.RecordBatch.from_arrays([part.column("node"), lists], ["node", "filters"])

    return run


def _compare(similarity: float):
    """Links within one block of a filter's vectors, or between two.

    A link counts in the lowest filter that both vectors pass. Returns, per
    vector with links, how many rows it links with and the local group it is in.
    """

    def run(key: tuple, block: pa.Table) -> pa.Table:
        here, i, j = (k.as_py() for k in key)
        vectors, side = _stack(block["vector"]), block["side"].to_numpy()
        linked = vectors @ vectors.T >= similarity
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= side[:, None] != side[None, :]
        if linked.any():
            lists = block["filters"].to_pylist()
            row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            passed = np.concatenate([np.array(x, np.int64) for x in lists])
            lower, column = np.unique(passed[passed < here], return_inverse=True)
            before = np.zeros((len(lists), len(lower)), np.float32)
            before[row[passed < here], column] = 1
            linked &= ~(before @ before.T > 0)
        group = np.arange(len(vectors))
        while True:
            lowest = np.minimum(group, np.where(linked, group[None, :], len(vectors)).min(axis=1, initial=len(vectors)))
            if (lowest == group).all():
                break
            group = lowest[lowest]
        counts = linked @ block["copies"].to_numpy()
        rows = np.flatnonzero(counts)
        return pa.table({"a": block["node"].take(pa.array(rows)), "b": block["node"].take(pa.array(group[rows])), "links": pa.array(counts[rows], pa.int64())})

    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``similarity`` or more.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable over links, its own
    included), ``kept`` (whether the row has that id). Vectors that are null, empty
    or zero or hold a null, NaN or infinite component link with nothing, nor do
    vectors of different lengths. Rows with the same direction form one class and
    are compared once. A null id is smallest only where no other id is. Every
    link is verified in double precision; a pair is overlooked if it
    shares no filter, which happens to at most about one in 10,000 right at
    ``similarity`` and less often to closer ones, however many vectors there are.
    """
    ids = vectors.schema[id_column].dataType.simpleString()
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.mapInArrow(_as_units, f"id {ids}, vector binary")
    rows = stored(rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.md5("vector"))), "unit-vectors")
    classes = rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("smallest"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    classes = stored(classes, "vector-classes")
    lengths = classes.groupBy(F.length("vector").alias("bytes")).count().collect()
    codes = {r["bytes"]: CapCode.sized(r["count"], similarity, r["bytes"] // 8) for r in lengths}
    passed = stored(classes.select("node", "vector").mapInArrow(_memberships(codes), "node string, filters array<long>"), "filters-passed")

    members = passed.select("node", F.explode("filters").alias("filter"))
    sizes = members.groupBy("filter").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(sizes.select("filter", F.ceil(F.col("size") / BLOCK).alias("blocks")), "filter")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = members.withColumn("side", own).withColumn("other", other)
    members = members.select("filter", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "node")
    full = members.join(classes.select("node", "copies", "vector"), "node").join(passed, "node")
    found = full.groupBy("filter", "i", "j").applyInArrow(_compare(similarity), "a string, b string, links long")
    found = stored(found, "vector-links")

    roots = connected_components(found.select("a", "b"))
    named = classes.select("node", "smallest", "copies").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
    smallest = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = named.join(smallest, "root").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("id", "node").join(named, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    )
