"""Spelling variants against all pairs of words."""

import random
from collections import Counter

from credence.llm.spelling import affected_grams, decompose, letter_runs, spelling_variants


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def expected(words: Counter, dominance: int = 5):
    forms, found = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= dominance * n else None
        found[word] = len(others)
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        yield word, form, root, n, found[word], words[form] if form else None


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    words = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(6, 12)))
        for n in (300, 50, 9, 5):
            words[word] += n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bb", "é"]) + word[at + rng.randint(0, 1) :]
    words |= Counter({"aaaaaa": 40, "aaaaaaa": 8, "aaaaaaaa": 8, "shorty": 4, "tiny": 90})
    kept = Counter({w: n for w, n in words.items() if len(w) >= 6 and n >= 5})
    rows = spark.createDataFrame([(w, n) for w, n in words.items()] + [(None, 9)], "word string, times int").selectExpr("word", "explode(sequence(1, times)) as n")
    assert sorted(map(tuple, spelling_variants(rows).collect()), key=str) == sorted(expected(kept), key=str)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Élan-VITAL x2É\n"), (2, None), (3, ""), (None, "ab" * 50_000), (4, "日本 ab")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "Élan"), (1, "vital"), (1, "x"), (1, "É"), (None, "ab" * 50_000), (4, "ab")]


def test_a_changed_letter_affects_only_the_grams_that_contain_it():
    frequent = frozenset(["ab", "aba", "abab", "ba", "é\0"])
    for word in ("ababab", "bababéa", "aaaaabab", "abcdefgh"):
        grams = decompose(word, frequent, 5)
        bound = affected_grams(grams)
        assert bound < len(word)
        for at in range(len(word)):
            for other in (word[:at] + "b" + word[at + 1 :], word[:at] + word[at + 1 :], word[:at] + "a" + word[at:]):
                lost = Counter(grams) - Counter(decompose(other, frequent, 5))
                assert lost.total() <= bound
