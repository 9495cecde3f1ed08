"""Shards of limited size by extendible hashing.

A directory maps the leading bits of a row's hash to a shard. It starts with one
shard for everything; only a shard over its byte limit splits, on its next bit.
Sums are kept for ``STEP`` bits at a time, so a round of splits costs one pass
over (hash, size) pairs and the directory of a round stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.storage import stored

STEP = 12
HASH_BITS = 60


def _leading(bits) -> F.Column:
    return F.expr(f"shiftrightunsigned(hash, cast(64 - {bits} as int))")


def shard_directory(sized: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """(bits, table) for each round of splits; a table has cell (the leading bits) and depth (bits its shard uses; null: split further).

    ``sized`` has hash and bytes, none over ``max_bytes``.
    """
    rounds, rows = [], sized
    for bits in range(STEP, HASH_BITS + 1, STEP):
        cells = rows.groupBy(_leading(bits).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        # A cell lies in one possible shard for each depth of this round.
        first = 0 if bits == STEP else bits - STEP + 1
        nested = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(first), F.lit(bits))).alias("depth"))
        shard = Window.partitionBy("depth", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
        fitting = F.min(F.when(F.col("shard_bytes") <= max_bytes, F.col("depth")))
        table = stored(nested.withColumn("shard_bytes", F.sum("bytes").over(shard)).groupBy("cell").agg(fitting.alias("depth")), "shard-directory")
        rounds.append((bits, table))
        too_large = table.where("depth is null").select("cell")
        if too_large.isEmpty():
            break
        rows = rows.withColumn("cell", _leading(bits)).join(too_large, "cell", "left_semi").drop("cell")
    return rounds


def assign_shards(docs: DataFrame, key: list[str], text_column: str = "text", max_bytes: int = 128 << 20) -> DataFrame:
    """Add (or replace) the struct ``shard`` (name, depth, bytes: the row's own) so that no shard holds more than ``max_bytes`` of text.

    ``name`` is the shard's hash prefix in binary digits ("" if one shard holds
    all). The row's shard follows from the values of ``key``, which should tell
    rows apart: rows equal in all of them are never separated. A text longer
    than the limit gets a shard to itself, named after its hash, with depth
    null. Null and empty texts weigh nothing.
    """
    docs = docs.withColumn("shard", F.struct(F.xxhash64(*key).alias("hash"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes")))
    sized = stored(docs.select("shard.*").where(F.col("bytes") <= max_bytes), "shard-sizes")
    depth = F.lit(None).cast("int")
    hashed = docs.select(F.struct(*docs.drop("shard").columns).alias("doc"), "shard.*")
    for bits, table in shard_directory(sized, max_bytes):
        found = table.select(F.col("cell").alias(f"cell_{bits}"), F.col("depth").alias(f"depth_{bits}"))
        hashed = hashed.join(found, (_leading(bits) == F.col(f"cell_{bits}")) & F.col("bytes").between(0, max_bytes), "left")
        depth = F.coalesce(depth, F.col(f"depth_{bits}"))
    depth = F.when(F.col("bytes") <= max_bytes, F.coalesce(depth, F.lit(HASH_BITS)))
    hashed = hashed.withColumn("depth", depth)
    digits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(shiftrightunsigned(hash, 64 - depth)), depth, '0')"))
    name = F.when(F.col("depth").isNull(), F.concat(F.lit("single-"), F.hex("hash"))).otherwise(digits)
    return hashed.select("doc.*", F.struct(name.alias("name"), "depth", "bytes").alias("shard"))
