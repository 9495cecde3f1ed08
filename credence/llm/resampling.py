"""Selecting documents like a target corpus by importance resampling.

Two bag-of-n-gram models over hashed buckets are estimated, one from the target
texts and one from all texts. A document's weight is the ratio of its
probabilities under them; Gumbel noise on the log-weights turns the k largest
sums into a draw of k documents without replacement in proportion to weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.storage import stored
from credence.llm.words import Texts, mix, pieces

BUCKETS = 10_000
# Target texts that its model is estimated from, at most.
MAX_TARGET_ROWS = 20_000

# Letters and digits of ASCII, and every byte of a longer UTF-8 character.
_WORD_BYTES = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def ngram_buckets(batch: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every token and of every pair of neighbouring tokens.

    A token is a run of letters and digits or a run of other characters.
    """
    spans = [np.stack(batch.spans(other)) for other in (~_WORD_BYTES, _WORD_BYTES | _SPACE)]
    text, starts, ends = (merged := np.concatenate(spans, axis=1))[:, np.argsort(merged[1], kind="stable")]
    single = batch.hashes(starts, ends)
    beside = text[1:] == text[:-1]
    pairs = mix(single[:-1] * np.uint64(3) + single[1:])[beside]
    return np.r_[text, text[1:][beside]], (np.r_[single, pairs] % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, how often each bucket occurs in all texts."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, texts in pieces(batch.column("text")):
            counts += np.bincount(ngram_buckets(Texts.of(texts))[1], minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])


def count_ngrams(texts: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in the column ``text``."""
    counted = texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return counts


def _weigh(log_ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column("text")):
                text, bucket = ngram_buckets(Texts.of(texts))
                weight = np.bincount(text, log_ratio[bucket], len(texts))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, len(texts)) for c in ("id", "draw")), pa.array(weight)], ["id", "draw", "log_weight"])

    return run


def kth_largest(keys: DataFrame, k: int, bins: int = 1024) -> float | None:
    """The ``k``-th largest value of the column ``key``, found by counting in ever narrower ranges; None if there are fewer."""
    low, high, wanted = None, None, k
    while True:
        inside = keys if low is None else keys.where(F.col("key").between(low, high))
        if low is None:
            low, high = inside.agg(F.min("key"), F.max("key")).first()
            if low is None:
                return None
        width = (high - low) / bins
        place = F.least(F.floor((F.lit(high) - F.col("key")) / F.lit(width or 1.0)), F.lit(bins - 1))
        counted = inside.groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in sorted(counted.collect()):
            if wanted <= row.n:
                break
            wanted -= row.n
        else:
            return None
        if wanted == row.n or row.low == row.high:
            return row.low
        low, high = row.low, row.high


def resample(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Draw documents that resemble the texts of ``target`` (column text).

    Returns one row per input row: ``id``, ``log_weight`` (log-probability under
    the target's model minus that under the model of all texts), ``key``
    (log-weight plus Gumbel noise from seed, id and text) and ``kept``: whether
    the key is among the largest ``share`` of all. Rows equal in id and text
    have equal keys and stay or go together. Null and empty texts have a
    log-weight of 0. Without target texts every document weighs the same.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(F.lit(seed), id_column, text_column).alias("draw"))
    raw, wanted = count_ngrams(rows), count_ngrams(target)
    log_ratio = np.zeros(BUCKETS)
    if wanted.any():
        log_ratio = np.where(raw > 0, np.log((wanted + 1) / (wanted.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS)), 0.0)
    id_type = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(_weigh(log_ratio), f"id {id_type}, draw long, log_weight double")
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    weighed = stored(weighed.select("id", "log_weight", (F.col("log_weight") - F.log(-F.log(uniform))).alias("key")), "weighed-documents")
    least = kth_largest(weighed, round(share * weighed.count()))
    return weighed.withColumn("kept", F.col("key") >= F.lit(least) if least is not None else F.lit(False))
