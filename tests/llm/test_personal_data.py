"""Personal data against a plain reading of the fixed patterns, and identifiers learned from context."""

import re

import pytest

from credence.llm.personal_data import find_personal_data, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in value.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
    }[kind]


# Made-up addresses and numbers.
TEXTS = [
    None, "", "nothing here", "write to ann.lee@example.com or bob@mail.example.org.", "@@ a@b a@b.c a@b..c x@y.z@q.r", "日本 😀 é@x.io joe+tag@x-y.co.uk",
    "hosts 10.0.0.1, 256.1.1.1, 1.2.3.4.5.6.7.8 and 010.001.000.255 and 1.2.3", "999.1.2.3.4.5", "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 4111  1111",
    "call +44 (0)20 7946 0000, +1 555, +123456789012345678", "+1 415 555 0132 +1 415 555 0133", "5500000000000004 x 378282246310005+4111111111111111",
    "a" * 300_000 + "@example.com", "1." * 50_000, "+1" + "(" * 50_000, "0 " * 50_000, "mail\nme@x.org\r\n\t+49 30 1234567\n",
]


def test_fixed_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, personal string, fixed int")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert len(found) == len(TEXTS) and found[1].fixed == 1
    for i, text in enumerate(TEXTS):
        expected = sorted((m.start(), k, m.end(), kind) for k, kind in enumerate(PATTERNS) for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0]))
        assert [(s.start, s.end, s.kind) for s in found[i].personal.fixed] == [(a, b, kind) for a, _, b, kind in expected], (text or "")[:60]
        assert all(text[s.start : s.end] == s.value for s in found[i].personal.fixed)


@pytest.fixture(scope="module")
def announced(spark):
    rows = [(i, f"Note {i}: please call phone number +1 415 555 {1000 + i} today") for i in range(40)]
    rows += [(100, "He said phone number 415-555-0199 is old."), (101, "The parcel weighs 123456789 units"), (101, "The parcel weighs 123456789 units")]
    return find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))


def test_words_before_known_numbers_reveal_others(announced):
    learned = {(r.doc_id, s.value, s.kind) for r in announced.collect() for s in r.personal.learned}
    assert learned == {(100, "415-555-0199", "phone")}


def test_numbers_in_groups_are_learned_whole(spark):
    # Made-up numbers.
    rows = [(i, f"Note {i}: please call phone number +1 415 555 {1000 + i} today") for i in range(40)]
    spellings = ["415 555 0199", "(415) 555-0199", "415.555 0199", "030 1234567"]
    rows += [(100 + i, f"He said phone number {number} is old.") for i, number in enumerate(spellings)]
    rows += [(200, "The columns hold 415 555 0177 units"), (201, "7 " * 50_000 + "x")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, s.value, s.kind) for r in found.collect() for s in r.personal.learned} == {(100 + i, n, "phone") for i, n in enumerate(spellings)}
    masked = {r.doc_id: r.text for r in mask_personal_data(found).collect()}
    assert {masked[100 + i] for i in range(len(spellings))} == {"He said phone number [PHONE] is old."}


def test_masking(announced):
    texts = {r.doc_id: r.text for r in mask_personal_data(announced).collect()}
    assert texts[7] == "Note 7: please call phone number [PHONE] today"
    assert texts[100] == "He said phone number [PHONE] is old."
    assert texts[101] == "The parcel weighs 123456789 units"
    assert announced.count() == 43


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "text string")).count() == 0
