"""Exact duplicates against a dictionary of normalised texts."""

import string

import pytest

from credence.llm.exact_duplicates import exact_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc)
    return sorted((doc, max(g), len(g), doc == max(g)) for g in groups.values() for doc in g)


@pytest.mark.parametrize("block_bytes", [1, 3, 4096])
def test_equals_a_dictionary_of_texts(spark, block_bytes):
    texts = ["Abc", "aBC", "abc ", None, "", "É", "é", "ab", "ba", "aab", "aba", "ab" * 50, "ab" * 50 + "a", "AB" * 50, "x" * 9000, "X" * 9000, "x" * 8999 + "y", "日本語"]
    rows = [(i, t) for i, t in enumerate(texts + ["a hot text"] * 300 + texts[::2])]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=block_bytes)
    assert sorted(found.select("doc_id", "copies.*").collect()) == expected(rows)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(1, "a", "x", 1), (1, "A", "x", 1), (None, "a", "y", 2), (None, "b", "z", 3), (None, "b", "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string, `row` int").withColumnRenamed("row", "copies")
    found = exact_duplicates(docs)
    assert found.columns == ["doc_id", "name", "copies"]
    out = [tuple(r) for r in found.select("doc_id", "name", "copies.*").collect()]
    assert sorted(out, key=str) == sorted([(1, "x", 1, 3, True), (1, "x", 1, 3, False), (None, "y", 1, 3, False), (None, "z", None, 2, True), (None, "z", None, 2, False)], key=str)
    assert exact_duplicates(docs.limit(0)).count() == 0
