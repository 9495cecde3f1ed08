"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of equal size. All blocks are sorted, and equal
ones get one integer as their name. Then pairs of neighbouring names are named
the same way, which halves the names of a text each time, until one is left.
Two texts have the same last name after the same number of steps only if they
are equal: no step trusts a hash, so there is nothing to verify afterwards.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from credence.llm.groups import join_groups
from credence.llm.storage import stored

BLOCK_BYTES = 4096


def lower_ascii(text: str) -> Column:
    """The text of a column with A-Z in lower case and nothing else changed; null is empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows and columns of ``docs`` but the text, with ``copies``: keep_id, size and kept.

    Texts are equal if they are identical once A-Z are read as a-z; a null text is an
    empty one, and empty texts are equal. ``size`` rows share the text, the one with the
    largest id stays (``keep_id``), and only it has ``kept``. Null ids come last; of rows
    repeated with their id, one stays. A column named ``copies`` is replaced.
    """
    others = [c for c in docs.columns if c not in (text, "copies")]
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(F.col(id).alias("id"), F.struct(*others).alias("columns")).alias("doc"),
        lower_ascii(text).cast("binary").alias("bytes"),
    )
    cut = f"transform(sequence(0, greatest(0, (length(bytes) - 1) div {block_bytes})), i -> substring(bytes, int(i * {block_bytes} + 1), {block_bytes}))"
    blocks = rows.select("row", "doc", F.expr(cut).alias("blocks"))
    blocks = blocks.select("row", "doc", (F.size("blocks") - 1).cast("long").alias("last"), F.posexplode("blocks").alias("at", "value"))
    named = name_values(blocks.select("row", F.col("at").cast("long"), "last", F.when(F.col("at") == 0, F.col("doc")).alias("doc"), "value"))
    longest = named.agg(F.max("last")).first()[0] or 0

    whole = named.where("last = 0").select("row", "doc", F.lit(0).alias("step"), "name")
    for step in range(1, int(longest).bit_length() + 1):
        pairs = named.where("last > 0").groupBy("row", F.expr("at div 2").alias("at")).agg(
            F.expr("any_value(last) div 2").alias("last"), F.first("doc", ignorenulls=True).alias("doc"),
            F.min_by("name", "at").alias("left"), F.when(F.count("*") == 2, F.max_by("name", "at")).alias("right"),
        )
        named = name_values(pairs.select("row", "at", "last", "doc", F.concat_ws(",", "left", "right").cast("binary").alias("value")))
        whole = whole.unionByName(named.where("last = 0").select("row", "doc", F.lit(step).alias("step"), "name"))

    groups = whole.groupBy("step", "name").agg(F.count("*").alias("size"), F.max(F.struct("doc.id", "row")).alias("keep"))
    found = join_groups(whole, groups, ["step", "name"], "size")
    copies = F.struct(F.col("keep.id").alias("keep_id"), "size", (F.col("row") == F.col("keep.row")).alias("kept"))
    return found.select("doc.columns.*", copies.alias("copies"))


def name_values(rows: DataFrame) -> DataFrame:
    """``rows`` with an integer ``name`` in place of the binary ``value``: one name for each distinct value.

    Rows are sorted by the hash of the value, then the value, so equal values are
    neighbours and a change between neighbours starts a new name. Ranges of the sort may
    end within the rows of one hash; a value that many rows share is spread over tasks.
    Each task reports the values at both of its ends, and those names are made one.
    """
    kept = [c for c in rows.columns if c != "value"]
    ranged = rows.withColumn("hash", F.xxhash64("value")).repartitionByRange("hash", "row", "at").sortWithinPartitions("hash", "value")
    schema = StructType([StructField(f.name, f.dataType) for f in rows.select(kept).schema]).add("name", "long").add("end", "binary")
    named = stored(ranged.select(*kept, "hash", "value").mapInArrow(_name_sorted, schema), "names")
    # Two ends of each task hold one value each, but for colliding hashes.
    ends = named.where("end is not null").select("name", "end")
    same = ends.join(ends.groupBy("end").agg(F.min("name").alias("first")), "end").where("name <> first").select("name", "first")
    joined = named.where("end is null").join(F.broadcast(same), "name", "left")
    return joined.select(*kept, F.coalesce("first", "name").alias("name"))


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names for sorted values, unique among all tasks, and at last the values of the first and the last hash."""
    name = (TaskContext.get().partitionId() << 40) - 1
    value = first_hash = last_hash = None
    first: dict[int, bytes] = {}
    last: dict[int, bytes] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        values, hashes = batch.column("value"), batch.column("hash").to_numpy()
        new = np.ones(len(values), bool)
        new[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        new[0] = value is None or values[0].as_py() != value
        names = name + np.cumsum(new)
        if first_hash is None:
            first_hash = hashes[0]
        if last_hash != hashes[-1]:
            last, last_hash = {}, hashes[-1]
        for ends, hash in ((first, first_hash), (last, last_hash)):
            ends |= {int(names[i]): values[i].as_py() for i in np.flatnonzero(new & (hashes == hash))}
        name, value = int(names[-1]), values[-1].as_py()
        columns = [c for f, c in zip(batch.schema, batch.columns) if f.name not in ("hash", "value")]
        kept = [f for f in batch.schema if f.name not in ("hash", "value")]
        schema = pa.schema([*kept, pa.field("name", pa.int64()), pa.field("end", pa.binary())])
        yield pa.record_batch([*columns, pa.array(names), pa.nulls(len(names), pa.binary())], schema=schema)
    if value is not None:
        ends = first | last
        yield pa.record_batch([*(pa.nulls(len(ends), f.type) for f in kept), pa.array(list(ends), pa.int64()), pa.array(list(ends.values()), pa.binary())], schema=schema)
