"""Finding and masking personal data.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers. These
seeds then teach the words that stand before such data: word patterns and the
identifiers behind them score each other for a few rounds, and identifiers that
fit no fixed pattern but follow trusted words are added.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credence.llm.storage import stored

# Where a run of the given characters starts, or where the match before ended: the only places where the leftmost
# match can begin. It keeps the search linear on very long words.
_AT_RUN = r"(?:\G|(?<![{0}]))"
_TOKEN = "A-Za-z0-9@._%+=/:#-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_LUHN = f"""aggregate(split(reverse({_DIGITS}), ''), struct(0 as i, 0L as sum), (a, d) -> if(d = '', a,
    struct(a.i + 1 as i, a.sum + if(a.i % 2 = 0, int(d), int(d) * 2 % 10 + int(d) div 5) as sum)), a -> a.sum % 10 = 0)"""

# Per kind: its pattern, a character that texts with a match contain, and what a match ``m`` must fulfil.
FIXED = {
    "email": (_AT_RUN.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "true"),
    "ip": (_AT_RUN.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", f"m.value rlike '^{_BYTE}([.]{_BYTE}){{3}}$'"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "", f"length({_DIGITS}) between 12 and 19 and {_LUHN}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+", f"length({_DIGITS}) between 9 and 15"),
}
IDENTIFIER = _AT_RUN.format(_TOKEN) + f"[{_TOKEN}]*[0-9@][{_TOKEN}]*"
# Groups of digits joined by single spaces, dots, hyphens or brackets, as in national phone numbers. The groups are
# bounded, so that columns of figures are searched in linear time.
GROUPED = r"(?:\(|" + _AT_RUN.format(_TOKEN) + r")[0-9]++(?:(?:\)[\x20.-]?|[\x20.-]\(?)[0-9]++(?![A-Za-z@])){1,7}+"
# An identifier has an @ or as many digits as this.
MIN_DIGITS = 5
# Share of the identifiers behind certain words that must be of one kind for the words to be trusted.
MIN_TRUST = 0.8
ROUNDS = 3

# Matches whose places are summed at a time.
BLOCK = 32
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def located(text: str, pattern: str, kind: str, valid: str) -> str:
    """SQL for the ``valid`` matches of ``pattern`` in order: their places in code points and the two words before each.

    Places are sums over the matches before. They are summed by blocks, because
    ``aggregate`` copies what it has gathered at every step.
    """
    before = f"translate(regexp_extract(right(m.gap, 60), r'(\\S+\\s+)?\\S+\\s*$', 0), '{ascii_uppercase}', '{ascii_lowercase}')"
    span = f"named_struct('kind', '{kind}', 'start', seen.at + length(m.gap), 'end', seen.at + length(m.gap) + length(m.value), 'value', m.value, 'before', {before})"
    return rf"""flatten(flatten(transform(
        array(zip_with(regexp_extract_all({text}, r'{pattern}', 0), split({text}, r'{pattern}', -1), (value, gap) -> struct(value, gap))),
        matches -> transform(
            aggregate(sequence(1, size(matches), {BLOCK}), array(0), (starts, first) -> array_append(starts, element_at(starts, -1)
                + aggregate(slice(matches, first, {BLOCK}), 0, (n, m) -> n + length(m.gap) + coalesce(length(m.value), 0)))),
            (start, i) -> aggregate(
                slice(matches, i * {BLOCK} + 1, {BLOCK}),
                struct(start as at, cast(array() as {SPANS}) as spans),
                (seen, m) -> if(m.value is null, seen, struct(
                    seen.at + length(m.gap) + length(m.value) as at, if({valid}, array_append(seen.spans, {span}), seen.spans) as spans)),
                seen -> seen.spans)))))"""


def fixed_spans(text: str) -> Column:
    """Every valid match of the fixed patterns in a text column, by start and kind."""
    found = (f"if(contains({text}, '{sign}'), {located(text, pattern, kind, valid)}, array())" for kind, (pattern, sign, valid) in FIXED.items())
    order = f"array_position(array({', '.join(map(repr, FIXED))}), {{0}}.kind)"
    return F.expr(f"""array_sort(concat({', '.join(found)}), (a, b) ->
        case when a.start <> b.start then sign(a.start - b.start) else sign({order.format('a')} - {order.format('b')}) end :: int)""")


def learned_identifiers(found: DataFrame) -> DataFrame:
    """(value, kind) of identifiers that stand behind the words that usually announce data of that kind.

    ``found`` has the arrays ``fixed`` and ``others``. Words are trusted for a kind
    by the mean score of the distinct values behind them, a value scores as its
    most trusted words, and fixed matches score 1.
    """
    seeds = found.select(F.explode("fixed").alias("s")).select("s.*")
    others = found.select(F.explode("others").alias("s")).select("s.*").withColumn("kind", F.lit(None).cast("string"))
    words = F.explode(F.array_distinct(F.array(F.regexp_extract("before", r"(\S+)\s*$", 1), F.regexp_replace(F.trim("before"), r"\s+", " ")))).alias("words")
    links = stored(seeds.unionByName(others).select("value", "kind", words).where("words <> ''").distinct(), "identifier-contexts")
    sizes = links.groupBy("words").agg(F.count("*").alias("n"))
    known = links.where("kind is not null").select("words", "kind", F.lit(1.0).alias("score"))
    guessed = None
    for _ in range(ROUNDS):
        scores = known if guessed is None else known.unionByName(links.where("kind is null").drop("kind").join(guessed, "value").select("words", "kind", "score"))
        trust = scores.groupBy("words", "kind").agg(F.sum("score").alias("sum")).join(sizes, "words")
        trust = trust.select("words", F.col("kind").alias("as_kind"), (F.col("sum") / (F.col("n") + 1)).alias("trust")).where("trust > 0.5")
        best = links.where("kind is null").join(trust, "words").groupBy("value").agg(F.max(F.struct("trust", "as_kind")).alias("best"))
        guessed = stored(best.select("value", F.col("best.as_kind").alias("kind"), F.col("best.trust").alias("score")), "identifier-scores")
    return guessed.where(F.col("score") >= MIN_TRUST).select("value", "kind")


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add (or replace) the struct ``personal``: ``fixed`` and ``learned``, arrays of spans of the text.

    A span has kind, start and end (code points, end exclusive), value and the
    words before it. ``fixed`` is ordered by start and kind; spans of different
    kinds may overlap. ``learned`` ones never overlap a fixed one. Every input row
    stays, repeated rows too; null and empty texts have no spans.
    """
    docs = docs.drop("personal")
    enough = f"contains(m.value, '@') or length({_DIGITS}) >= {MIN_DIGITS}"
    apart = "not exists(fixed, f -> f.start < s.end and s.start < f.end)"
    # Punctuation after an identifier is not part of it.
    trimmed = "transform(o, s -> struct(s.kind, s.start, s.start + length(rtrim('.:/', s.value)) as end, rtrim('.:/', s.value) as value, s.before))"
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.struct(*docs.columns).alias("doc"), text.alias("text"), F.monotonically_increasing_id().alias("row"))
    # Groups without a space or bracket are found as one identifier already.
    grouped = f"if(text rlike '[0-9][ )]', {located('text', GROUPED, '', f"m.value rlike '[ ()]' and {enough}")}, array())"
    found = found.withColumn("fixed", fixed_spans("text")).withColumn("o", F.expr(f"concat({located('text', IDENTIFIER, '', enough)}, {grouped})"))
    found = stored(found.select("row", "doc", "fixed", F.expr(f"filter({trimmed}, s -> {apart})").alias("others")), "identifiers")

    learned = learned_identifiers(found)
    spans = found.select("row", F.explode("others").alias("s")).join(learned, F.col("s.value") == learned.value)
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("s.start", "s.end", learned.kind, learned.value, "s.before"))).alias("learned"))
    # A number in groups stands for the identifiers that its parts would be.
    spans = spans.withColumn("grouped", F.expr("filter(learned, s -> s.value rlike '[ ()]')"))
    outermost = "filter(learned, s -> s.value rlike '[ ()]' or not exists(grouped, g -> g.start <= s.start and s.end <= g.end))"
    spans = spans.select("row", F.expr(outermost).alias("learned"))
    spans = stored(spans.withColumn("learned", F.expr("transform(learned, s -> struct(s.kind, s.start, s.end, s.value, s.before))")), "learned-identifiers")
    joined = found.join(spans, "row", "left").withColumn("learned", F.coalesce("learned", F.expr(f"cast(array() as {SPANS})")))
    return joined.select("doc.*", F.struct("fixed", "learned").alias("personal"))


def mask_personal_data(found: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every span of ``personal`` in the text by its kind in brackets; overlapping spans become one."""
    ordered = "array_sort(transform(concat(personal.fixed, personal.learned), s -> struct(s.start, -s.end as back, s.kind)))"
    text = f"`{text_column}`"
    masked = f"""aggregate({ordered}, struct(0 as at, cast(array() as array<string>) as parts),
        (a, s) -> case when s.start >= a.at then struct(-s.back as at, array_append(a.parts, concat(substring({text}, a.at + 1, s.start - a.at), '[', upper(s.kind), ']')) as parts)
                       else struct(greatest(a.at, -s.back) as at, a.parts as parts) end,
        a -> concat(array_join(a.parts, ''), substring({text}, a.at + 1)))"""
    spans = F.size("personal.fixed") + F.size("personal.learned")
    return found.withColumn(text_column, F.when(spans > 0, F.expr(masked)).otherwise(F.col(text_column))).drop("personal")
