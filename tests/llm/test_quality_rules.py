"""Quality rules against a plain Python count, and the classifier on texts it has not seen."""

import random
import re
from collections import Counter

import pytest

from credence.llm.quality_rules import judge_quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = "river market window garden letter morning teacher village".split()
POOR = "click buy now free cheap pills casino bonus".split()


def counted(text):
    words, lines = WORDS.findall(text or ""), [line for line in (text or "").split("\n") if WORDS.search(line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def passage(seed, vocabulary, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "s", "ed", ","]) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(passage(i, (POOR, GOOD)[i % 2]), i % 2) for i in range(200)]
    return spark.createDataFrame([*rows, (None, 1), ("no label", None)], "text string, quality int")


def test_statistics_equal_a_plain_count(spark, labelled):
    texts = [
        None, "", " \t\n ", "one", "a b c a b c", "a a a a", "x\n\nx\r\nx \nx", "\x0b\x0c", "é日本   #$%&|<>*", "no\x00nul no\x00nul no\x00nul",
        "line one\nline two\nline one\n" * 40, passage(1, GOOD), passage(1, GOOD), passage(2, GOOD, 150_000),
    ]
    docs = spark.createDataFrame([(i, t, "old", 5) for i, t in enumerate(texts)], "doc_id long, text string, quality string, n_words int").repartition(2)
    found = judge_quality(docs, labelled)
    assert found.columns == ["doc_id", "text", "n_words", "quality"]
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        quality = rows[i].quality
        assert (quality.n_words, quality.word_chars, quality.n_symbols, quality.n_dup_lines, quality.n_repeat_words) == counted(text), repr(text)[:60]
        assert quality.base_failed == (quality.n_words < 50 or 100 * quality.n_repeat_words > 50 * quality.n_words)
        assert rows[i].n_words == 5 and rows[i].text == text and not (quality.base_failed and quality.kept)


def test_classifier_tells_unseen_texts_apart(spark, labelled):
    docs = spark.createDataFrame([(passage(1000 + i, (POOR, GOOD)[i % 2]), i % 2) for i in range(100)], "text string, good int")
    assert judge_quality(docs, labelled).where("quality.kept = (good = 1)").count() >= 95


def test_empty_tables(spark, labelled):
    docs = spark.createDataFrame([(passage(3, GOOD),)], "text string")
    assert judge_quality(docs.limit(0), labelled).count() == 0
    assert judge_quality(docs, labelled.limit(0)).first().quality.kept
