"""Spelling variants of words, found through an index of variable-length grams.

A gram starts at every letter of a word and grows until few words share it, so the
index has no long lists but where words agree in many letters. Which letters a gram
takes depends on these letters alone: one changed letter can only affect the grams
that contain it. A word's largest number of grams over one letter therefore bounds
how many of its grams a near word can lack, and a near word must appear in one of
as many lists and one more. Only these lists, the word's shortest, are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.exact_duplicates import lower_ascii
from credence.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Shortest grams, and the share of all grams above which one is too frequent and grows by a letter.
# Not more than 1 / FREQUENT grams of each length can be frequent.
SHORTEST_GRAM = 2
FREQUENT = 1e-4
END = "\0"


def letter_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, word) of every longest run of letters in the whole texts, A-Z in lower case; null texts have none."""
    return docs.select(F.col(id).alias("id"), F.explode(F.regexp_extract_all(lower_ascii(text), F.lit(LETTERS), F.lit(0))).alias("word"))


def spelling_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """One row for each frequent word of ``words`` (a row per occurrence in column ``word``): its usual spelling.

    Words with ``min_letters`` letters and ``min_count`` occurrences (``n``) take part. Two are near
    if one inserted, deleted or replaced letter makes them equal; ``n_near`` counts a word's near
    words. The most frequent of them (ties: the first in code-point order) is the word's ``form`` if it
    occurs ``dominance`` times as often or more, with ``form_n``. ``root`` is where the forms
    of forms end, the word itself without a form. Null words are ignored; other columns are not used.
    """
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    vocabulary = stored(counted, "vocabulary")
    pairs = near_words(vocabulary, min_letters - 1)
    near = pairs.select("word", "other", "other_n").unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    ranked = vocabulary.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.other").alias("form"), (-F.col("best.col1")).alias("form_n"))
    usual = F.col("form_n") >= dominance * F.col("n")
    formed = stored(ranked.withColumns({"form": F.when(usual, F.col("form")), "form_n": F.when(usual, F.col("form_n"))}), "forms")
    return formed.join(_roots(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(vocabulary: DataFrame, longest_gram: int) -> DataFrame:
    """(word, n, other, other_n): every two near words of ``vocabulary`` (word, n; distinct words) once.

    ``longest_gram`` must be less than the letters of any word: then each word has a gram without the changed letter.
    """
    frequent = frequent_grams(vocabulary, longest_gram)
    grams = vocabulary.mapInPandas(lambda batches: _grams(batches, frequent, longest_gram), "word string, n long, letters int, place int, gram string, affected int")
    # Rare grams first; the affected ones and one more are enough to meet every near word.
    sizes = grams.groupBy("gram").agg(F.count("*").alias("size"))
    lists = grams.join(sizes, "gram").groupBy("word", "n", "letters", "affected").agg(F.array_sort(F.collect_list(F.struct("size", "gram", "place"))).alias("lists"))
    index = stored(lists.select("word", "n", "letters", F.explode(F.slice("lists", 1, F.col("affected") + 1)).alias("list")).select("word", "n", "letters", "list.gram", "list.place"), "gram-index")

    # A gram keeps its place if the change is behind it, and moves by the difference in length if it is before.
    moves = F.explode(F.expr("array(named_struct('longer', 0, 'by', 0), named_struct('longer', 1, 'by', 0), named_struct('longer', 1, 'by', 1))"))
    seeking = index.select("word", "n", "gram", "letters", "place", moves.alias("move"))
    seeking = seeking.select("word", "n", "gram", (F.col("letters") + F.col("move.longer")).alias("letters"), (F.col("place") + F.col("move.by")).alias("place"), F.col("move.longer").alias("longer"))
    met = seeking.join(index.withColumnsRenamed({"word": "other", "n": "other_n"}), ["gram", "letters", "place"])
    near = met.where("(longer = 1 or word < other) and levenshtein(word, other, 1) = 1")
    return stored(near.select("word", "n", "other", "other_n").distinct(), "near-words")


def frequent_grams(vocabulary: DataFrame, longest_gram: int) -> frozenset[str]:
    """Grams shorter than ``longest_gram`` that begin at more than ``FREQUENT`` of all letters; their number is bounded by that share."""
    marked = vocabulary.select(F.concat("word", F.lit(END)).alias("word"))
    starts = F.explode(F.expr("sequence(1, length(word) - 1)"))
    sizes = F.explode(F.expr(f"sequence({SHORTEST_GRAM}, {longest_gram - 1})"))
    letters = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    grams = marked.select("word", starts.alias("start")).select("word", "start", sizes.alias("size")).where("start + size - 1 <= length(word)")
    found = grams.groupBy(F.expr("substring(word, start, size)").alias("gram")).count().where(F.col("count") > FREQUENT * letters)
    return frozenset(r.gram for r in found.collect())


def decompose(word: str, frequent: frozenset[str], longest: int) -> list[str]:
    """The gram that starts at each letter of ``word``; the end of the word counts as a letter."""
    marked = word + END
    grams = []
    for start in range(len(word)):
        end = start + SHORTEST_GRAM
        while end < len(marked) and end - start < longest and marked[start:end] in frequent:
            end += 1
        grams.append(marked[start:end])
    return grams


def affected_grams(grams: list[str]) -> int:
    """The largest number of grams that contain the same letter."""
    over = [0] * (len(grams) + 1)
    for start, gram in enumerate(grams):
        for place in range(start, start + len(gram)):
            over[place] += 1
    return max(over)


def _grams(batches: Iterator[pd.DataFrame], frequent: frozenset[str], longest: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for word, n in zip(batch["word"], batch["n"]):
            grams = decompose(word, frequent, longest)
            affected = affected_grams(grams)
            rows += [(word, n, len(word), place, gram, affected) for place, gram in enumerate(grams)]
        yield pd.DataFrame(rows, columns=["word", "n", "letters", "place", "gram", "affected"])


def _roots(formed: DataFrame) -> DataFrame:
    """(word, root) of every word with a form. Each step doubles how many forms are followed; counts grow with every form, so chains end."""
    roots = stored(formed.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if further.where("moved").isEmpty():
            return further.select("word", "root")
        roots = further.select("word", "root")
