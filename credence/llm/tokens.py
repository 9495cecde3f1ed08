"""Encoding and decoding text with a SentencePiece model on the tokenizers library.

The model file is rebuilt piece by piece: normaliser, word marker, unigram scores
or merges, and the byte pieces that spell characters outside the vocabulary. The
result must agree with the SentencePiece library before it is used.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from credence.llm.words import pieces

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, UNKNOWN, BYTE = 1, 4, 2, 6
# Text that a worker encodes at once, words that the library encodes at once, and words that a worker remembers.
BATCH_BYTES = 1 << 18
NEW_WORDS = 10_000
KNOWN_WORDS = 200_000

_WORD = re.compile(" *[^ ]+| +")


def _merges(pieces: list) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored result first."""
    scores = {p.piece: p.score for p in pieces if p.type in (NORMAL, USER_DEFINED)}
    joins = [(-score, i, piece[:k], piece[k:]) for i, (piece, score) in enumerate(scores.items()) for k in range(1, len(piece)) if piece[:k] in scores and piece[k:] in scores]
    return [(left, right) for _, _, left, right in sorted(joins)]


def build_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizers-library twin of a serialised SentencePiece model (unigram or BPE)."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    vocabulary, trainer, rules = list(proto.pieces), proto.trainer_spec, proto.normalizer_spec
    unknown = next(i for i, p in enumerate(vocabulary) if p.type == UNKNOWN)
    if trainer.model_type == UNIGRAM:
        # The library finds every piece in a text, so those that stand for no text get names that texts do not have.
        named = [(p.piece if p.type in (NORMAL, USER_DEFINED, BYTE) else f"\x00{i}\x00", p.score) for i, p in enumerate(vocabulary)]
        core = models.Unigram(named, unk_id=unknown, byte_fallback=trainer.byte_fallback)
    elif trainer.model_type == BPE:
        numbers = {p.piece: i for i, p in enumerate(vocabulary)}
        core = models.BPE(numbers, _merges(vocabulary), unk_token=vocabulary[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError(f"neither a unigram nor a BPE model: type {trainer.model_type}")
    tokenizer = Tokenizer(core)

    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] if rules.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    # A text that spells the name of a byte piece is cut, so that the piece is not found there.
    splits = [pre_tokenizers.Split(Regex("<(?=0x[0-9A-F]{2}>)"), "isolated")] if trainer.model_type == UNIGRAM else []
    if not any(MARKER in p.piece.lstrip(MARKER) for p in vocabulary):
        # No piece crosses from a word to the next marker, so words can be encoded, and remembered, one by one.
        splits.append(pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated"))
    if splits:
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splits)
    strip = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


def verify_parity(model: bytes) -> None:
    """Encode and decode lines made of the whole vocabulary, and some unusual texts, with both libraries."""
    processor, tokenizer, encoder = SentencePieceProcessor(model_proto=model), build_tokenizer(model), Encoder(model)
    names = [processor.id_to_piece(i).replace(MARKER, " ") for i in range(processor.get_piece_size())]
    lines = ["".join(names[i : i + 50]) for i in range(0, len(names), 50)]
    lines += ["", " ", "  two  spaces ", "tab\tand\nline", "\N{SNOWMAN}\N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT}", "<s> </s> <unk> <0x0A>", "aaaaaaaa" * 9]
    for line, expected in zip(lines, processor.encode(lines, num_threads=1)):
        got = tokenizer.encode(line, add_special_tokens=False)
        if expected != got.ids or expected != encoder.encode([line])[0][0].as_py():
            raise ValueError(f"the rebuilt tokenizer encodes {line[:80]!r} differently")
        if processor.decode(expected) != tokenizer.decode(got.ids, skip_special_tokens=False):
            raise ValueError(f"the rebuilt tokenizer decodes {line[:80]!r} differently")


class Encoder:
    """Encodes texts and tells whether they decode to the same text.

    Where the model treats every word by itself (with the spaces before it), a
    batch's new words are encoded once each and the texts are put together from
    them; otherwise whole texts are encoded.
    """

    def __init__(self, model: bytes) -> None:
        self.whole = build_tokenizer(model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        crossing = any(MARKER in p.piece.lstrip(MARKER) for p in proto.pieces)
        self.by_word = not (crossing or rules.precompiled_charsmap or rules.remove_extra_whitespaces)
        self.prefix = " " if rules.add_dummy_prefix else ""
        self.words = build_tokenizer(model)
        self.words.normalizer = normalizers.Replace(" ", MARKER)
        self.words.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])
        self._forget()

    def _forget(self) -> None:
        """Known words by number; the ids of word i are ids[ends[i - 1] : ends[i]]."""
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.changed = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        encoded = [e.ids for e in self.words.encode_batch_fast(words, add_special_tokens=False)]
        changed = [a != b for a, b in zip(words, self.words.decode_batch(encoded, skip_special_tokens=False))]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(encoded), np.int32)]
        self.ends = np.r_[self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in encoded])]
        self.changed = np.r_[self.changed, np.array(changed, bool)]

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Token ids of each text, and whether they decode to it."""
        if not self.by_word or any(MARKER in t for t in texts):
            ids = [e.ids for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]
            same = [a == b for a, b in zip(texts, self.whole.decode_batch(ids, skip_special_tokens=False))]
            return pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())
        split = [_WORD.findall(self.prefix + t) if t else [] for t in texts]
        words = list(chain.from_iterable(split))
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = list(set(words) - self.known.keys())
        for start in range(0, len(new), NEW_WORDS):
            self._learn(new[start : start + NEW_WORDS])
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.ends[number + 1] - self.ends[number]
        before = np.r_[0, np.cumsum(sizes)]
        ids = self.ids[np.repeat(self.ends[number] - before[:-1], sizes) + np.arange(before[-1])]
        upto = np.r_[0, np.cumsum([len(s) for s in split], dtype=np.int64)]
        changed = np.r_[0, np.cumsum(self.changed[number])][upto]
        return pa.ListArray.from_arrays(pa.array(before[upto], pa.int32()), pa.array(ids)), pa.array(changed[1:] == changed[:-1])


@lru_cache(maxsize=2)
def _worker_encoder(model: bytes, threads: int) -> Encoder:
    os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
    return Encoder(model)


def task_cores(spark: SparkSession) -> int:
    """Cores that each task of the session may use."""
    return int(spark.conf.get("spark.task.cpus", "1"))


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text", threads: int | None = None) -> DataFrame:
    """Add (or replace) ``tokens``, the token ids of the text, and ``lossless``: whether they decode to the same text.

    ``model`` is the content of a SentencePiece model file. Every row stays. Null
    and empty texts have no tokens. ``lossless`` is false where the model's
    normaliser changes the text. Each task encodes on ``threads`` threads, by default
    as many as it has cores.
    """
    verify_parity(model)
    threads = threads or task_cores(docs.sparkSession)
    docs = docs.drop("tokens", "lossless")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(model, threads)
        for batch in batches:
            for first, texts in pieces(batch.column(text_column), BATCH_BYTES):
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, *encoder.encode(texts.to_pylist())], [*batch.schema.names, "tokens", "lossless"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}tokens array<int>, lossless boolean")


def decode_tokens(encoded: DataFrame, model: bytes, tokens_column: str = "tokens", threads: int | None = None) -> DataFrame:
    """Add (or replace) ``decoded``, the text that the token ids spell; null ids give an empty text."""
    encoded = encoded.drop("decoded")
    threads = threads or task_cores(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _worker_encoder(model, threads).whole
        for batch in batches:
            texts = tokenizer.decode_batch([ids or [] for ids in batch.column(tokens_column).to_pylist()], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}decoded string")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
