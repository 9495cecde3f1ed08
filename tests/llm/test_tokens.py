"""Rebuilt tokenizers against the SentencePiece library."""

from types import SimpleNamespace

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from credence.llm.tokens import MARKER, build_tokenizer, decode_tokens, encode_texts, read_model, task_cores, verify_parity

TEXTS = [None, "", " ", "Hello  world", " leading and trailing ", "tab\tline\nend", "日本語 😀 naïve café", "a" * 5000, "long text " * 40_000, f"has a {MARKER} marker", "<s></s>"]


def unigram_model() -> bytes:
    """A small hand-made unigram model with byte pieces."""
    proto = sentencepiece_model_pb2.ModelProto()
    kinds = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256))]
    words = [(MARKER, -3.0), (f"{MARKER}the", -2.0), (f"{MARKER}th", -2.5), ("e", -3.5), ("ther", -4.1), ("r", -3.7), *((c, -5.0) for c in "abcdfghijklmnopqstuvwxyz")]
    for piece, score, kind in [*kinds, *((w, s, 1) for w, s in words)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    return proto.SerializeToString()


@pytest.mark.parametrize("model", [read_model, unigram_model])
def test_tokens_equal_those_of_sentencepiece(spark, model):
    model = model()
    verify_parity(model)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens int")
    encoded = encode_texts(docs, model)
    rows = {r.doc_id: r for r in decode_tokens(encoded, model).collect()}
    reference = SentencePieceProcessor(model_proto=model)
    for i, text in enumerate(TEXTS):
        assert rows[i].tokens == reference.encode(text or ""), repr(text)[:40]
        assert rows[i].lossless == (rows[i].decoded == (text or ""))
        assert rows[i].lossless or MARKER in text


def test_unknown_model_types_are_refused():
    proto = sentencepiece_model_pb2.ModelProto()
    proto.pieces.add(piece="<unk>", score=0.0, type=2)
    proto.trainer_spec.model_type = 3
    with pytest.raises(ValueError):
        build_tokenizer(proto.SerializeToString())


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "text string"), read_model()).count() == 0


def test_threads_follow_the_cores_of_a_task(spark):
    assert task_cores(spark) == 1
    assert task_cores(SimpleNamespace(conf={"spark.task.cpus": "3"})) == 3
