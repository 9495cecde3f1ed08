"""Near-duplicate documents against a comparison of all pairs."""

import random
import re

import pytest

from credence.llm.near_duplicates import drop_near_duplicates, near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def edited(text, rng, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", "  \n", "One two", "one TWO", "one two three", "É a b c", "é a b c"]
    for _ in range(12):
        text = " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 60, 300])))
        texts += [text, text.upper(), text] + [edited(text, rng, rng.randrange(1, 1 + len(text.split()) // 15 + 1)) for _ in range(6)]
    chain = " ".join(f"c{i}" for i in range(200))
    for _ in range(25):
        texts.append(chain)
        chain = edited(chain, rng, 3)
    wide = " ".join(f"h{i}" for i in range(120))
    texts += [edited(wide, rng, rng.randrange(0, 6)) for _ in range(260)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    texts = made_up_texts()
    sets = [shingles(t, words) for t in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if a and b and 100 * (both := len(a & b)) >= percent * (len(a) + len(b) - both)
    ]
    expected = components(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, node string, bucket int")
    found = near_duplicates(docs, words=words, percent=percent).collect()
    assert sorted((r.id, r.n_shingles, r.component_id, r.kept) for r in found) == [(i, len(s), expected[i], expected[i] == i) for i, s in enumerate(sets)]


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(100))
    rows = [(1, long), (1, long), (2, long + " end"), (3, None), (3, None), (4, ""), (None, "alone here"), (5, long.upper()), (6, "something else")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted([(1, long), (3, None), (3, None), (4, ""), (None, "alone here"), (6, "something else")], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0 and drop_near_duplicates(docs).count() == 0
