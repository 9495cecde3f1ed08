"""Importance resampling prefers texts like the target's and draws the wanted number."""

import random

import pytest

from credence.llm.resampling import kth_largest, resample


def text(seed, topic):
    rng = random.Random(seed)
    return " ".join(rng.choice(topic) for _ in range(60))


def test_documents_like_the_target_are_drawn(spark):
    sea, tax = "wave harbour sail tide anchor".split(), "form audit ledger refund levy".split()
    rows = [(i, text(i, (tax, sea)[i % 2]), int(i < 40 and i % 2)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, log_weight int")
    target = docs.where("log_weight = 1").select("text")
    found = resample(docs, target, share=0.25).collect()
    kept = [r.id for r in found if r.kept]
    assert len(found) == 402 and len(kept) == 100 and all(i % 2 for i in kept if i < 900)
    assert {r.log_weight for r in found if r.id >= 900} == {0.0}
    assert sorted(found) == sorted(resample(docs.repartition(5), target, share=0.25).collect())


def test_no_target_and_empty_table(spark):
    docs = spark.createDataFrame([(i, "a b") for i in range(10)], "doc_id long, text string")
    assert {r.log_weight for r in resample(docs, docs.limit(0), 0.5).collect()} == {0.0}
    assert resample(docs.limit(0), docs, 0.5).count() == 0


@pytest.mark.parametrize("bins", [2, 7, 1024])
def test_kth_largest(spark, bins):
    rng = random.Random(1)
    values = [rng.gauss(0, 1) for _ in range(300)] + [1e6, -1e6] + [0.25] * 50
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 2, 100, 160, 352):
        assert kth_largest(keys, k, bins) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(keys, 353, bins) is None
