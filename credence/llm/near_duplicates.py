"""Near-duplicate documents: MinHash sketches, banding, exact verification, components.

Sketches follow the fast similarity sketching scheme: in each round every
shingle falls into one hashed bin and keeps the bin's smallest value; texts
whose bins are not all full go another round, and the last rounds visit the
bins one by one, so that every coordinate is certain to fill.

Texts with the same shingle set form one class and are compared once. In each
band bucket all classes are first verified against the bucket's most central
class. Buckets that still hold separate groups are then compared in full, block
by block, which finds links between classes that the centre misses. No step
lists the pairs within a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.functions.joins import broadcast_if_bounded
from credence.llm.components import connected_components
from credence.llm.storage import stored
from credence.llm.words import Texts, distinct, mix, pieces, shingles

# Shingle sets of one bucket that a task compares with each other at a time.
BLOCK = 200
# Text keys (8 bytes each) that may be sent to every executor.
MAX_BROADCAST_KEYS = 2_000_000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and value of the distinct shingles of each text, A-Z read as a-z."""
    batch = Texts.of(texts, lower=True)
    text, starts, ends = batch.words()
    return distinct(*shingles(text, batch.hashes(starts, ends), words))


def sketch(text: np.ndarray, values: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """``size`` (at most 128) MinHash coordinates for each text that has a shingle."""
    out = np.full((n_texts, size), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    for step in range(2 * size):
        hashed = mix(values + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = ((hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if step < size else step - size
        np.minimum.at(flat, text * size + place, np.uint64(step << 56) | (mix(hashed) >> np.uint64(8)))
        open_texts = (out == np.iinfo(np.uint64).max).any(axis=1)
        going_on = open_texts[text]
        if not going_on.any():
            break
        text, values = text[going_on], values[going_on]
    return out


def _fingerprints(text: np.ndarray, values: np.ndarray, n_texts: int) -> pa.Array:
    """16 bytes that identify each text's shingle set; null without shingles."""
    out, counts = np.zeros((n_texts, 2), np.uint64), np.bincount(text, minlength=n_texts)
    if len(text):
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        for k, seed in enumerate((0x1234567, 0xABCDEF01)):
            out[text[first], k] = np.add.reduceat(mix(values ^ np.uint64(seed)), first)
    return pa.array([x.tobytes() if n else None for x, n in zip(out, counts)], pa.binary())


def _sketch_batches(words: int, rows: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column("text")):
                n = len(texts)
                text, values = shingle_sets(texts, words)
                coordinates = sketch(text, values, n, rows * bands).reshape(n, bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (n, bands)).copy()
                for k in range(rows):
                    keys = mix(keys * np.uint64(31) + coordinates[:, :, k])
                sizes = np.bincount(text, minlength=n)
                offsets = np.r_[0, np.cumsum(np.where(sizes > 0, bands, 0))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, n),
                        batch.column("text_key").slice(first, n),
                        pa.array(sizes, pa.int64()),
                        _fingerprints(text, values, n),
                        pa.ListArray.from_arrays(offsets, pa.array(keys[sizes > 0].reshape(-1).view(np.int64))),
                    ],
                    ["id", "text_key", "n_shingles", "node", "buckets"],
                )

    return run


def _set_batches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column("text")):
                text, values = shingle_sets(texts, words)
                offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([_fingerprints(text, values, len(texts)), sets], ["node", "shingles"])

    return run


def _links_between(percent: int):
    """Compare the sets that stand apart from their bucket's main group with a block of the bucket's sets.

    For each of them, one link to every other group it belongs with is enough.
    """

    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        base, apart = block[block.role == 0], block[block.role == 1]
        a, b = [], []
        if len(base) and len(apart):
            sizes = base.shingles.map(len).to_numpy()
            values, owner = np.concatenate(base.shingles.to_numpy()), np.repeat(np.arange(len(base)), sizes)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            nodes, groups = base.node.to_numpy(), base.group.to_numpy()
            for node, group, own in zip(apart.node, apart.group, apart.shingles):
                low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
                counts = high - low
                hits = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
                shared = np.bincount(owner[hits], minlength=len(base))
                linked = np.flatnonzero(100 * shared >= percent * (sizes + len(own) - shared))
                for other, i in {groups[i]: i for i in linked}.items():
                    if other != group:
                        a.append(node)
                        b.append(nodes[i])
        return pd.DataFrame({"a": pd.Series(a, dtype=object), "b": pd.Series(b, dtype=object)})

    return run


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80, rows: int = 5, bands: int = 24
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, its own included),
    ``kept`` (whether the row has that smallest id), ``group`` (a key of its
    component) and ``text_key`` (a hash of its text).

    A text shorter than ``words`` words is one shingle; null, empty and blank
    texts have none and link with nothing. Rows that repeat an id with the same
    text share a component and are all ``kept`` or all not. A null id is never
    smallest unless its whole component has none. Other columns are not read.

    With the default ``rows`` and ``bands`` a pair at similarity 0.8 shares a
    bucket with probability 0.9999; every link is confirmed on full sets.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(_sketch_batches(words, rows, bands), f"id {id_type}, text_key long, n_shingles long, node binary, buckets array<long>"),
        "sketches",
    )
    filled = sketches.where("node is not null")
    # One row per distinct set; exact copies meet here and nowhere later.
    classes = filled.groupBy("node").agg(
        F.min("id").alias("smallest"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets")
    )
    entries = classes.select(F.explode("buckets").alias("bucket"), "node", "n", "text_key")
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(entries.join(shared, "bucket"), "bucket-members")

    # The class with the most neighbours over all its buckets is compared with everyone else in the bucket.
    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    centre = members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node", "n")).alias("centre"))
    centre = stored(centre.select("bucket", F.col("centre.node").alias("centre"), F.col("centre.n").alias("centre_n")), "bucket-centres")
    pairs = members.join(centre, "bucket").where("node <> centre").where(F.least("n", "centre_n") * 100 >= F.greatest("n", "centre_n") * percent)
    pairs = stored(pairs.select("node", "centre").distinct(), "candidates")

    needed = broadcast_if_bounded(stored(members.select("text_key").distinct(), "needed-texts"), MAX_BROADCAST_KEYS)
    candidates = texts.join(needed, "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
    sets = stored(candidates.select("text").mapInArrow(_set_batches(words), "node binary, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")

    left = pairs.join(sets, "node").select("centre", F.col("node").alias("a"), F.col("shingles").alias("own"))
    both = left.join(sets.withColumnRenamed("node", "centre"), "centre")
    overlap = F.size(F.array_intersect("own", "shingles"))
    links = both.where(100 * overlap >= percent * (F.size("own") + F.size("shingles") - overlap)).select("a", F.col("centre").alias("b"))
    links = stored(links, "centre-links")
    groups = connected_components(links)

    links = links.unionByName(stored(_remaining_links(members, centre, sets, groups, percent), "other-links"))
    roots = connected_components(links)
    named = classes.select("node", "smallest").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = named.join(smallest, "root").select("node", F.col("root").alias("group"), "component_id")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    found = sketches.join(named, "node", "left").select("id", "n_shingles", component.alias("component_id"), "group", "text_key")
    return found.select("id", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), "group", "text_key")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings: int) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, and every text without a word; ``settings`` as in ``near_duplicates``.

    The row with the smallest id stays. If rows with that id differ, the one with
    the smallest hash of the text stays, and of equal rows any one.
    """
    found = stored(near_duplicates(docs, id_column, text_column, **settings).where("group is not null"), "near-duplicates")
    first = found.where("kept").groupBy("group").agg(F.min("text_key").alias("first"))
    dropped = found.join(first, "group").where("not kept or text_key <> first").select("id", "text_key").distinct()
    repeated = found.where("kept").groupBy("id", "text_key").agg(F.count("*").alias("n")).where("n > 1").select("id", "text_key")
    same = lambda other: docs[id_column].eqNullSafe(other["id"]) & (F.xxhash64(docs[text_column]) == other["text_key"])
    # Texts stay where they are as long as the keys may be sent to them.
    dropped, repeated = (broadcast_if_bounded(stored(keys, name), MAX_BROADCAST_KEYS) for keys, name in ((dropped, "dropped-documents"), (repeated, "repeated-rows")))
    kept = docs.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same(repeated), "left_anti").unionByName(
        kept.join(repeated, same(repeated), "left_semi").dropDuplicates([id_column, text_column])
    )


def _remaining_links(members: DataFrame, centre: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between separate groups that share a bucket of three or more classes."""
    grouped = members.where("size > 2").join(groups, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("group"))
    main = centre.join(groups.withColumnRenamed("node", "centre"), "centre", "left").select("bucket", F.coalesce("root", "centre").alias("main"))
    grouped = stored(grouped.join(main, "bucket").withColumn("apart", F.col("group") != F.col("main")), "bucket-groups")
    counts = grouped.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("apart").alias("n_apart")).where("n_apart > 0")
    counts = counts.select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil(F.col("n_apart") / BLOCK).alias("apart_blocks"))
    rows = grouped.join(counts, "bucket")
    block = lambda n: F.pmod(F.xxhash64("node", "bucket"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    base = rows.select("bucket", block("blocks").alias("i"), every("apart_blocks").alias("j"), "node", "group", F.lit(0).alias("role"))
    apart = rows.where("apart").select("bucket", every("blocks").alias("i"), block("apart_blocks").alias("j"), "node", "group", F.lit(1).alias("role"))
    return base.unionByName(apart).join(sets, "node").groupBy("bucket", "i", "j").applyInPandas(_links_between(percent), "a binary, b binary")
