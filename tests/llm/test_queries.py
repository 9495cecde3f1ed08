"""The ready-made jobs on a small folder, every returned column against a plain Python version."""

import hashlib
import math
import random
import re
import zlib
from itertools import combinations

import pytest

from credence.llm import queries
from tests.llm.test_personal_data import PATTERNS, valid
from tests.llm.test_quality_rules import GOOD, POOR, WORDS, counted, passage

LONG = passage(900, GOOD, 120)
# Made-up texts: odd ones, copies but for case, near copies, and some with personal data.
TEXTS = [
    None, "", " \n\t", "One", "one", "ONE", "É", "é", "two words", "Two Words", LONG, LONG.upper(), LONG + " end", "start " + LONG, LONG.replace(" ", "\n"), LONG[:400],
    "mail ann@example.com, card 4111 1111 1111 1111, host 10.0.0.1 😀 or +44 20 7946 0000", "10.0.0.256 and 4111 1111 1111 1112 and +12", "a b c a b c\na b c a b c\n",
] + [passage(i, (POOR, GOOD)[i % 2], 60) for i in range(60)]
IDS = [7 * i + 3 for i in range(len(TEXTS))]
SOURCES = ["web", "Books", None, "news", "web", "web"]
DOCS = {i: (text, SOURCES[k % 6]) for k, (i, text) in enumerate(zip(IDS, TEXTS))}


def groups(ids, links):
    """The smallest id reachable from each id."""
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("corpus")
    # Further columns carry names that the jobs use themselves.
    docs = [(i, text, source, 1, "x", 2, 3, 4) for i, (text, source) in DOCS.items()]
    columns = "doc_id long, text string, source string, quality int, toxic string, id int, kept int, size int"
    spark.createDataFrame(docs, columns).repartition(3).write.parquet(str(out / "documents.parquet"))
    labels = [(i, k % 2, 1 - k % 2, "x") for k, i in enumerate(IDS) if k > 18] + [(IDS[0], 1, 0, "x"), (IDS[1], None, None, None), (10 ** 9, 1, 1, "x")]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string").write.parquet(str(out / "labels.parquet"))
    return str(out)


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len(DOCS)
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_quality(spark, folder):
    found = by_id(queries.judged_documents(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, (text, _) in DOCS.items():
        words, _, _, _, repeated = counts = counted(text)
        failed = words < 50 or 100 * repeated > 50 * words
        assert found[i][:6] == (*counts, failed) and not (failed and found[i][6])


def test_toxicity(spark, folder):
    found = by_id(queries.toxicity_of_documents(spark, folder), "held_out", "score", "predicted")
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_near_duplicates(spark, folder):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, (text, _) in DOCS.items():
        words = WORDS.findall((text or "").translate(lower))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    links = [(a, b) for a, b in combinations(IDS, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    least = groups(IDS, links)
    assert len(links) > 8
    assert by_id(queries.near_duplicate_documents(spark, folder), "n_shingles", "component_id", "kept") == {i: (len(sets[i]), least[i], least[i] == i) for i in IDS}


def test_exact_duplicates(spark, folder):
    plain = {i: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "") for i, (text, _) in DOCS.items()}
    expected = {}
    for i, text in plain.items():
        same = [j for j in IDS if plain[j] == text]
        expected[i] = (max(same), len(same), max(same) == i, hashlib.sha256(text.encode()).hexdigest())
    assert by_id(queries.duplicate_documents(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_source_mix(spark, folder):
    size = {i: len(WORDS.findall(text or "")) for i, (text, _) in DOCS.items()}
    weights = {"Books": 3, "news": 1, "web": 2, None: 3}
    of = {s: sum(size[i] for i in IDS if DOCS[i][1] == s) for s in weights}
    target, left, free = {}, 1.5 * sum(of.values()), dict(weights)
    while free:
        even = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in free if even[s] > 2 * of[s]]
        target |= {s: 2.0 * of[s] for s in full} if full else even
        left -= sum(2.0 * of[s] for s in full)
        free = {s: w for s, w in free.items() if full and s not in full}
    found = by_id(queries.mixed_documents(spark, folder), "size", "source_size", "target", "taken")
    for i, (words, source_size, wanted, taken) in found.items():
        source = DOCS[i][1]
        assert (words, source_size) == (size[i], of[source]) and math.isclose(wanted, target[source]) and 0 <= taken <= 2 * words
    for source, wanted in target.items():
        assert abs(sum(found[i][3] for i in IDS if DOCS[i][1] == source) - wanted) <= max(size.values())
    assert found == by_id(queries.mixed_documents(spark, folder), "size", "source_size", "target", "taken")


def test_personal_data(spark, folder):
    kinds = ["email", "ip", "card", "phone"]
    found = by_id(queries.personal_data_in_documents(spark, folder), *[f"n_{k}" for k in kinds], "base_sha256", "spans")
    seen = set()
    for i, (text, _) in DOCS.items():
        places = [(m.start(), n, m.end()) for n, k in enumerate(kinds) for m in re.finditer(PATTERNS[k], text or "") if valid(k, m[0])]
        spans = [f"{kinds[n]}:{start}:{end}" for start, n, end in sorted(places)]
        assert found[i][:4] == tuple(sum(n == k for _, k, _ in places) for n in range(4))
        assert found[i][4] == hashlib.sha256(",".join(spans).encode()).hexdigest() and set(spans) <= set(found[i][5].split(","))
        seen |= {n for _, n, _ in places}
    assert len(seen) == 4


def test_near_vectors(spark, tmp_path):
    rng = random.Random(5)
    base = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(30)]
    near = [[x + rng.gauss(0, scale) for x in rng.choice(base)] for scale in (0.02, 0.2, 0.3, 0.35) for _ in range(30)]
    odd = [None, [0.0] * 32, [math.nan] * 32, [None] + base[0][1:], [math.inf] + base[0][1:]]
    vectors = {3 * k + 1: v for k, v in enumerate(base + near + odd)}
    spark.createDataFrame([(i, v, 1, 2) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int, id int").write.parquet(str(tmp_path / "embeddings.parquet"))
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(str(tmp_path / "embeddings.parquet")).collect()}
    sound = {i: v for i, v in stored.items() if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    links = [(a, b) for a, b in combinations(sound, 2) if cosine(sound[a], sound[b]) >= 0.95]
    least = groups(vectors, links)
    rows = queries.near_duplicate_embeddings(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, rows)) == [(i, sum(i in pair for pair in links), least[i], least[i] == i) for i in sorted(vectors)]
