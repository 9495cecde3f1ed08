"""Source mixes meet their targets; shards keep their limit and every row."""

from collections import Counter, defaultdict

import pytest

from credence.llm.mixing import mix_sources, repeat_documents
from credence.llm.sharding import assign_shards

SETTINGS = dict(weights=(3.0, 1.0, 2.0), share=1.5, max_epochs=2.0)


def filled(sizes, weights, total, epochs):
    """Targets by giving out the total in turns, a full source leaving the rest to the others."""
    target, open_ones = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_ones and total - sum(target.values()) > 1e-9:
        rest, weight = total - sum(target.values()), sum(weights[s] for s in open_ones)
        for s in list(open_ones):
            target[s] = min(epochs * sizes[s], target[s] + rest * weights[s] / weight)
            if target[s] >= epochs * sizes[s]:
                open_ones.remove(s)
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i * 37 % 90), ("a", "b", "b", "B", None, "é")[i % 6] if i % 2 else "hot", 1) for i in range(1, 900)]
    rows += [(1000, None, "a", 1), (1001, "", None, 1), (1002, " \n", "blank", 1), (1003, "x " * 50_000, "é", 1), (1003, "x " * 50_000, "é", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_taken_words_meet_the_targets(docs):
    rows = mix_sources(docs, **SETTINGS).collect()
    assert len(rows) == docs.count() and rows[0].asDict().keys() == {"doc_id", "text", "source", "size", "mix"}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.mix.size == len((r.text or "").split()) and 0 <= r.mix.taken <= 2 * r.mix.size
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.taken
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(ordered)}, 1.5 * sum(sizes.values()), 2.0)
    for r in rows:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(expected[r.source])
    for source in sizes:
        assert taken[source] == pytest.approx(expected[source], abs=2)


def test_reruns_agree_and_documents_repeat(docs):
    chosen = lambda d: Counter((r.doc_id, r.mix.taken) for r in mix_sources(d, **SETTINGS).collect())
    assert chosen(docs) == chosen(docs.repartition(7))
    copies = Counter(r.doc_id for r in repeat_documents(mix_sources(docs.where("doc_id < 1000"), **SETTINGS)).collect())
    assert set(copies.values()) == {1, 2}


def test_mix_of_nothing(docs):
    assert mix_sources(docs.limit(0), **SETTINGS).count() == 0
    assert [r.mix.taken for r in mix_sources(docs.where("doc_id = 1000"), **SETTINGS).collect()] == [0]


def test_no_shard_exceeds_its_limit(spark, docs):
    docs = docs.withColumnRenamed("size", "shard")
    rows = assign_shards(docs, ["doc_id"], max_bytes=2000).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in rows) == Counter((r.doc_id, r.text, r.source) for r in docs.collect())
    held, names = defaultdict(int), set()
    for r in rows:
        if r.shard.depth is None:
            assert r.shard.bytes > 2000 and r.shard.name.startswith("single-")
        else:
            assert len(r.shard.name) == r.shard.depth
            held[r.shard.name] += r.shard.bytes
            names.add(r.shard.name)
    assert max(held.values()) <= 2000
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    # A shard splits only because it was too large: two sibling shards together exceed the limit.
    assert all(held[n] + held[n[:-1] + "10"[int(n[-1])]] > 2000 for n in names if n and n[:-1] + "10"[int(n[-1])] in names)


def test_one_shard_for_little_text(docs):
    assert {r.shard.name for r in assign_shards(docs.where("doc_id < 5"), ["doc_id"]).collect()} == {""}
    assert assign_shards(docs.limit(0), ["doc_id"]).count() == 0
