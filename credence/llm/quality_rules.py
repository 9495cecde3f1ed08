"""Quality rules: a few text statistics, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed words and character
n-grams. It is fitted on labelled rows, its scores are turned into probabilities
on rows it has not seen, and texts below a fixed probability are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.words import Texts, distinct, pieces, shingles

FEATURES = 1 << 16
# Bytes of the character n-grams; UTF-8 letters outside English take two or more.
GRAM_SIZES = (3, 5)
# Labelled rows that take part in fitting, at most.
MAX_FITTING_ROWS = 2000
# Text that is taken apart at once; its features need about 150 times as much memory.
PIECE_BYTES = 1 << 18

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def features(batch: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text number, hashed feature) of every word, then of every n-gram of each size."""
    text, starts, ends = batch.words()
    found = [(text, _slot(batch.hashes(starts, ends), 0))]
    owner = np.repeat(np.arange(len(batch)), np.diff(batch.offsets))
    for size in GRAM_SIZES:
        starts = np.arange(max(0, len(batch.data) - size + 1))
        starts = starts[owner[starts] == owner[starts + size - 1]] if len(starts) else starts
        found.append((owner[starts], _slot(batch.hashes(starts, starts + size), size)))
    return found


def _slot(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes >> np.uint64(20)) + np.uint64(kind * 7919)).astype(np.int64) % FEATURES


@dataclass
class QualityModel:
    """Weights of the hashed features, and the line that maps a raw score to a log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def scores(self, batch: Texts) -> np.ndarray:
        """Raw score per text: the mean weight of its words plus the mean weight of each size of n-gram."""
        total = np.zeros(len(batch))
        for text, feature in features(batch):
            count = np.bincount(text, minlength=len(batch))
            total += np.bincount(text, self.weights[feature], len(batch)) / np.maximum(count, 1)
        return total

    def probabilities(self, batch: Texts) -> np.ndarray:
        return sigmoid(self.slope * self.scores(batch) + self.offset)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_quality_model(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, steps: int = 80) -> QualityModel:
    """Fit on four fifths of the rows, calibrate on the last fifth.

    Both classes weigh the same while fitting. With only one class present every
    text gets that class's probability.
    """
    found = []
    for first, part in pieces(texts, PIECE_BYTES):
        for text, slot in features(Texts.of(part)):
            pair, count = np.unique(text * FEATURES + slot, return_counts=True)
            size = np.bincount(text, minlength=len(part))
            found.append(((pair // FEATURES + first).astype(np.int32), (pair % FEATURES).astype(np.int32), (count / size[pair // FEATURES]).astype(np.float32)))
    labels = np.asarray(labels, float)
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(FEATURES), 0.0, 8.0 if labels.sum() or not len(labels) else -8.0)
    held = np.arange(len(labels)) % 5 == 0
    importance = np.where(labels == 1, 0.5 / max(1, labels[~held].sum()), 0.5 / max(1, (1 - labels[~held]).sum())) * ~held
    weights, mean, spread = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES)
    # Part by part, so that no step needs another copy of all features.
    score = lambda: sum(np.bincount(row, weights[feature] * value, len(labels)) for row, feature, value in found)
    for step in range(1, steps + 1):
        miss = (sigmoid(score()) - labels) * importance
        slope = sum(np.bincount(feature, miss[row] * value, FEATURES) for row, feature, value in found) + 1e-7 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return QualityModel(weights, *_calibrate(score()[held], labels[held]))


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds over the raw score (Platt's method, with his smoothed targets)."""
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    line = np.array([0.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ line)
        line -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-4 * np.eye(2), x.T @ (p - target) + 1e-4 * line)
    return float(line[0]), float(line[1])


def text_statistics(batch: Texts) -> dict[str, np.ndarray]:
    """Words, code points in words, symbols, repeated lines and words inside repeated three-word runs, per text."""
    n = len(batch)
    text, starts, ends = batch.words()
    hashes = batch.hashes(starts, ends)
    letters = np.r_[0, np.cumsum((batch.data & 0xC0) != 0x80)]
    symbols = np.r_[0, np.cumsum(_SYMBOLS[batch.data])]

    line_text, line_starts, line_ends = batch.lines()
    inside = np.r_[0, np.cumsum(~batch.blank())]
    worded = inside[line_ends] > inside[line_starts]
    lines = line_text[worded], batch.hashes(line_starts[worded], line_ends[worded])

    repeated = np.zeros(len(text) + 1, np.int64)
    run_text, runs = shingles(text, hashes, 3, whole_if_short=False)
    if len(runs):
        first = np.flatnonzero(text[: len(text) - 2] == text[2:])
        order = np.lexsort((runs, run_text))
        same = (run_text[order][1:] == run_text[order][:-1]) & (runs[order][1:] == runs[order][:-1])
        often = np.zeros(len(runs), bool)
        often[order[1:][same]] = often[order[:-1][same]] = True
        np.add.at(repeated, first[often], 1)
        np.add.at(repeated, first[often] + 3, -1)
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": np.bincount(text, letters[ends] - letters[starts], n).astype(np.int64),
        "n_symbols": symbols[batch.offsets[1:]] - symbols[batch.offsets[:-1]],
        "n_dup_lines": np.bincount(lines[0], minlength=n) - np.bincount(distinct(*lines)[0], minlength=n),
        "n_repeat_words": np.bincount(text, np.cumsum(repeated)[:-1] > 0, n).astype(np.int64),
    }


def judge_quality(
    docs: DataFrame,
    labelled: DataFrame,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    min_probability: float = 0.5,
    max_fitting_rows: int = MAX_FITTING_ROWS,
    text_column: str = "text",
) -> DataFrame:
    """Judge every text of ``docs``; all rows and columns stay and the struct ``quality`` is added (or replaced).

    ``quality`` has n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of the words in repeated three-word runs),
    probability (of good quality) and kept. ``labelled`` has text and quality
    (1 good, 0 poor); the classifier is fitted on at most ``max_fitting_rows`` of
    its rows, chosen by a hash of the text, and rows without a label or text are
    ignored. Without any labels the statistics alone decide. Null and empty texts
    have no words and fail.
    """
    docs = docs.drop("quality")
    rows = labelled.where("text is not null and quality in (0, 1)").select("text", F.col("quality").cast("int").alias("quality"))
    sample = rows.orderBy(F.xxhash64("text"), "quality").limit(max_fitting_rows).toArrow()
    model = fit_quality_model(sample["text"], sample["quality"].to_numpy())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(text_column), PIECE_BYTES):
                parsed = Texts.of(texts)
                found = text_statistics(parsed)
                failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeated_percent * found["n_words"])
                probability = model.probabilities(parsed)
                found |= {"base_failed": failed, "probability": probability, "kept": ~failed & (probability >= min_probability)}
                quality = pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, len(texts)).columns, quality], [*batch.schema.names, "quality"])

    quality = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, probability double, kept boolean"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(judge, f"{columns}, quality struct<{quality.replace(' ', ':').replace(',:', ',')}>")
