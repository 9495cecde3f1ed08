"""Toxicity scores on texts that took no part in training."""

import random

from credence.llm.toxicity import judge_toxicity, train_dictionaries

WORDS = [a + b for a in "ba de ki lo mu na po ra su ti".split() for b in "ber dan kel mor nis pal rim sot tun vez".split()]
INSULTS = "grumbwit snoltface dreckbrain".split()  # made up


def text(seed, toxic):
    rng = random.Random(seed)
    words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 200))]
    for _ in range(3 * toxic):
        words[rng.randrange(len(words))] = f"you {rng.choice(INSULTS)}"
    return " ".join(words)


def test_unseen_texts(spark):
    labelled = spark.createDataFrame([(text(i, i % 2), i % 2) for i in range(400)], "text string, toxic int")
    rows = [(i, text(i, i % 2), 9) for i in range(1000, 1200)]
    odd = [(1, None, 9), (2, "", 9), (3, " ", 9), (4, text(5, 0) * 2000, 9), (4, text(5, 0) * 2000, 9)]
    found = judge_toxicity(spark.createDataFrame([*rows, *odd], "doc_id long, text string, score int"), labelled, 0.5).collect()
    assert len(found) == 205 and all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.5) == (r.id % 2 == 1) for r in found if r.id >= 1000) >= 190
    assert not any(r.score >= 0.5 for r in found if r.id < 1000)


def test_one_class_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    ordinary = spark.createDataFrame([("fine text", 0), (None, 1)], "text string, toxic int")
    assert judge_toxicity(docs, ordinary, 0.0).first().score < 0.5
    assert judge_toxicity(docs, ordinary.limit(0), 0.0).first().score < 0.5
    assert judge_toxicity(docs.limit(0), ordinary, 0.0).count() == 0


def test_rare_insults_count_in_large_training_sets():
    rng = random.Random(2)
    insults = [f"{a}{b}xwit" for a in "gr sn dr fl pl zw".split() for b in "aeiou"]  # made up
    ordinary = [text(i, 0) for i in range(1000)]
    toxic = [f"{text(1000 + i, 0)} {insults[i // 20 % 30] if i < 600 else rng.choice(WORDS)}" for i in range(1000)]
    found = train_dictionaries(toxic, ordinary)[0].decode()
    assert sum(insult[:3] in found for insult in insults) == 30
    copies = [f"{text(5000, 0)} blorptak {i}" for i in range(100)]
    assert "blorp" not in train_dictionaries([*toxic[600:], *copies], ordinary)[0].decode()
