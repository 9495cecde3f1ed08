"""CSV files read in parallel, with quoted values that may hold line breaks.

A line break ends a record only outside quotes, so a reader that starts in the
middle of a file must know whether it starts inside quotes. One pass counts the quotes
of every file split; whether a split starts inside quotes follows from the counts before it.
Then all splits are read at once. Records that reach from one split into
the next are put together from their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE, HEAD, THROUGH, TAIL = range(4)

# What the parser gives for an empty value without quotes; with its default such a value could not be told from "".
NO_VALUE = "\0"


def read_csv_source(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file or a folder of them, each with the same header, as text columns.

    Quotes are doubled inside quoted values. An empty value is NULL, an empty quoted
    one is empty text; blanks are kept. Missing values at the end of a line are NULL, further ones are ignored.
    """
    columns = spark.read.option("header", True).option("escape", '"').csv(path).columns
    if not columns:
        raise ValueError(f"{path} has no header")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    across = _splits_across_quotes(lines)
    split = lines.select("value", F.xxhash64("file", "start").alias("split"), (F.col("start") == 0).alias("first"))
    parts = split.mapInArrow(lambda batches: _join_lines(batches, across), "part int, file int, start long, text string")
    records = parts.where(F.col("part") == WHOLE).select("text")
    if across:
        records = records.unionByName(_join_parts(parts.where(F.col("part") != WHOLE)))
    names = [f"c{i}" for i in range(len(columns))]
    values = F.from_csv(F.regexp_replace("text", "\r$", ""), ", ".join(f"{n} string" for n in names), {"escape": '"', "nullValue": NO_VALUE})
    return records.where("text not in ('', '\r')").select(values.alias("v")).select(*[F.col(f"v.{n}").alias(c) for n, c in zip(names, columns)])


def _splits_across_quotes(lines: DataFrame) -> dict[int, tuple[int, int, bool]]:
    """File number, start, and whether it starts inside quotes, for each split that starts or ends there; keys are hashes of file and start.

    One row per split reaches the driver, which plans every split in any case.
    """
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    counted = lines.groupBy("file", "start").agg(quotes.alias("odd"), F.xxhash64("file", "start").alias("split"))
    across, file, number, inside = {}, None, -1, False
    for row in sorted(counted.collect()):
        if row.file != file:
            file, number, inside = row.file, number + 1, False
        after = inside ^ bool(row.odd)
        if inside or after:
            across[row.split] = (number, row.start, inside)
        inside = after
    return across


def _join_lines(batches: Iterator[pa.RecordBatch], across: dict[int, tuple[int, int, bool]]) -> Iterator[pa.RecordBatch]:
    """Lines joined to records. A record cut by the start or the end of its split comes as a part, with its place."""
    split, inside, begun_before, lines = None, False, False, []

    def rest() -> list[tuple]:
        return [(THROUGH if begun_before else TAIL, *across[split][:2], "\n".join(lines))] if lines else []

    for batch in batches:
        values, splits = batch.column("value"), batch.column("split").to_numpy()
        odd = pc.count_substring(values, '"').to_numpy(zero_copy_only=False) % 2
        edges = [0, *(np.flatnonzero(splits[1:] != splits[:-1]) + 1), len(splits)]
        for begin, end in zip(edges, edges[1:]):
            joined = []
            if begin < end and splits[begin] != split:
                joined += rest()
                split, lines = splits[begin], []
                inside = begun_before = across.get(split, (0, 0, False))[2]
                begin += bool(batch.column("first")[begin].as_py())
            if begin < end:
                after = (np.cumsum(odd[begin:end]) + inside) % 2 == 1
                before = np.r_[inside, after[:-1]]
                for i in np.flatnonzero(before | after):
                    lines.append(values[begin + i].as_py())
                    if not after[i]:
                        joined.append((HEAD, *across[split][:2], "\n".join(lines)) if begun_before else (WHOLE, None, None, "\n".join(lines)))
                        lines, begun_before = [], False
                inside = bool(after[-1])
                yield _parts([(WHOLE, None, None)], values.slice(begin, end - begin).filter(pa.array(~(before | after))))
            yield _parts([r[:3] for r in joined], pa.array([r[3] for r in joined], pa.string()))
    last = rest()
    yield _parts([r[:3] for r in last], pa.array([r[3] for r in last], pa.string()))


def _parts(places: list[tuple], texts: pa.Array) -> pa.RecordBatch:
    if len(places) == 1:
        places = places * len(texts)
    part, file, start = zip(*places) if places else ((), (), ())
    return pa.record_batch([pa.array(part, pa.int32()), pa.array(file, pa.int32()), pa.array(start, pa.int64()), texts], names=["part", "file", "start", "text"])


def _join_parts(parts: DataFrame) -> DataFrame:
    """Records from parts in successive splits: a tail, then splits that lie within the record, then a head."""
    record = "sum(if(part = 3, 1, 0)) over (partition by file order by start, part)"
    numbered = parts.withColumn("record", F.expr(record))
    return numbered.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("parts")).select(
        F.array_join("parts.text", "\n").alias("text")
    )
