"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Every text is cut into short windows and each window is compressed with both: a
window that the toxic dictionary shortens more is closer to toxic text. The
savings of a text's windows become a probability by a calibrated line.

Each byte is widened to two before compression, so that a window's length
depends on how many known phrases it splits into and not on its single letters.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.quality_rules import sigmoid

WINDOW_WORDS = 4
PHRASE_LETTERS = range(3, 12)
COMMON_BYTES = 2000
# Log-likelihood ratio that a phrase needs for a place in the toxic dictionary, however many texts there are:
# among millions of phrases chance alone hardly gives one as much.
MIN_EVIDENCE = 20
# How many times more often toxic texts must have it.
MIN_RATIO = 20
# Labelled texts of each class that take part in training, at most.
MAX_TRAINING_ROWS = 1500

_WIDE = np.random.default_rng(1).permutation(1 << 16)[:256].astype("<u2")


def _phrases(text: str) -> set[str]:
    """The beginnings of a text's words, each after a space, and the whole words between spaces."""
    return {word[: n + 1] for word in {f" {w} " for w in text.split()} for n in range(PHRASE_LETTERS.start, min(len(word), PHRASE_LETTERS.stop))}


def without_copies(texts: list[str]) -> list[str]:
    """The texts of which at most half of the three-word runs stand in the texts before."""
    seen: set[tuple[str, ...]] = set()
    kept = []
    for text in texts:
        words = text.split()
        runs = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
        if 2 * len(runs & seen) <= len(runs):
            kept.append(text)
        seen |= runs
    return kept


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Contents of the dictionary for toxic and for ordinary text.

    Both hold the words that most ordinary texts use. The toxic one also holds
    phrases that toxic texts contain significantly more often, until each toxic
    text has several of them. Copies of a text count once.
    """
    toxic, ordinary = without_copies(toxic), without_copies(ordinary)
    in_toxic, in_ordinary = (Counter(p for text in texts for p in _phrases(text)) for texts in (toxic, ordinary))

    def evidence(phrase: str, count: int) -> float:
        """How much ``count`` toxic texts with the phrase speak for toxicity (their summed log-likelihood ratio)."""
        rates = (in_toxic[phrase] + 0.5) / (len(toxic) + 1), (in_ordinary[phrase] + 0.5) / (len(ordinary) + 1)
        return count * math.log(rates[0] / rates[1])

    holders = defaultdict(set)
    candidates = {p for p, n in in_toxic.items() if evidence(p, n) > MIN_EVIDENCE}
    for i, text in enumerate(toxic):
        for phrase in _phrases(text) & candidates:
            holders[phrase].add(i)
    telling, wanting = [], Counter({i: 4 for i in range(len(toxic))})
    while holders:
        best, phrase = max((evidence(p, len(texts & wanting.keys())), p) for p, texts in holders.items())
        if best < MIN_EVIDENCE:
            break
        # A window can match its letters inside any word, so there too ordinary texts must lack them.
        inside = sum(phrase.strip() in text for text in ordinary)
        if (in_toxic[phrase] + 0.5) / (len(toxic) + 1) < MIN_RATIO * (inside + 0.5) / (len(ordinary) + 1):
            del holders[phrase]
            continue
        telling.append(phrase)
        for i in holders[phrase]:
            wanting[i] -= 1
        wanting = +wanting
        holders = {p: texts for p, texts in holders.items() if not (p.startswith(phrase) or phrase.startswith(p))}
    common, size = [], 0
    for phrase, n in sorted(in_ordinary.items(), key=lambda item: (-item[1] * (len(item[0]) - 2), item[0])):
        if phrase.endswith(" ") and size < COMMON_BYTES:
            common.append(phrase)
            size += len(phrase.encode())
    shared = "".join(reversed(common))
    return (shared + "".join(reversed(telling))).encode(), shared.encode()


@dataclass
class ToxicityModel:
    """The two dictionaries and the line from a text's savings to its log-odds of being toxic."""

    toxic: bytes
    ordinary: bytes
    line: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def __post_init__(self) -> None:
        self._compressors = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def savings(self, text: str) -> np.ndarray:
        """Bytes by which the toxic dictionary shortens each window more than the ordinary one."""
        if self._compressors is None:
            form = dict(write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            params = zstandard.ZstdCompressionParameters.from_level(3, min_match=7, strategy=zstandard.STRATEGY_FAST, **form)
            contents = (zstandard.ZstdCompressionDict(_WIDE[np.frombuffer(d, np.uint8)].tobytes(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in (self.ordinary, self.toxic))
            self._compressors = [zstandard.ZstdCompressor(dict_data=c, compression_params=params).compress for c in contents]
        ordinary, toxic = self._compressors
        words = text.split()
        windows = (f" {' '.join(words[i : i + WINDOW_WORDS])} ".encode() for i in range(0, len(words), WINDOW_WORDS))
        wide = (_WIDE[np.frombuffer(w, np.uint8)].tobytes() for w in windows)
        return np.array([len(ordinary(w)) - len(toxic(w)) for w in wide], np.int64)

    def measures(self, text: str) -> np.ndarray:
        """What the calibrated line weighs: the largest savings, the mean savings and the share of windows with some."""
        saved = np.sort(self.savings(text))[::-1]
        if not len(saved):
            return np.array([0.0, 0.0, 0.0, 0.0, 1.0])
        return np.array([saved[0], saved[:3].sum() / 3, np.maximum(saved - 4, 0).sum() / math.sqrt(len(saved)), math.log(len(saved)), 1.0])

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        found = [self.measures(t or "") for t in texts]
        return sigmoid(np.array(found).reshape(-1, 5) @ self.line)


def fit_toxicity_model(texts: list[str], labels: list[int], toxic_share: float = 0.5) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and calibrate on the rest.

    ``toxic_share`` is how many of all labelled texts are toxic; ``texts`` may hold more of them.
    """
    split = lambda label, parts: [t for i, (t, y) in enumerate(zip(texts, labels)) if y == label and i % 3 in parts]
    model = ToxicityModel(*train_dictionaries(split(1, (0, 1)), split(0, (0, 1))))
    held = [(model.measures(t), y) for i, (t, y) in enumerate(zip(texts, labels)) if i % 3 == 2]
    if len({y for _, y in held}) < 2:
        model.line = np.array([0, 0, 0, 0, 3.0 if labels and min(labels) == 1 else -3.0])
        return model
    x, y = np.array([m for m, _ in held]), np.array([y for _, y in held], float)
    for _ in range(40):
        p = sigmoid(x @ model.line)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(5), x.T @ (p - y) + 1e-2 * model.line)
        model.line = model.line - step
    given = y.mean()
    model.line[-1] += math.log(toxic_share / (1 - toxic_share)) - math.log(given / (1 - given))
    return model


def judge_toxicity(docs: DataFrame, labelled: DataFrame, toxic_share: float, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text of ``docs``: one row (``id``, ``score``) per input row, ``score`` the probability of being toxic.

    ``labelled`` has text and toxic (0 or 1) and must be of bounded size: the
    models are trained from it in memory. Null texts in it are ignored. Null and
    empty texts of ``docs`` get the score of a text without any window. If only one
    class is labelled, every text gets that class.
    """
    rows = labelled.where("text is not null").orderBy(F.xxhash64("text"), "toxic").toArrow()
    model = fit_toxicity_model(rows["text"].to_pylist(), rows["toxic"].to_pylist(), min(max(toxic_share, 0.001), 0.999))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(batch.column("text").to_pylist()))], ["id", "score"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double")
