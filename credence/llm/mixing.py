"""Mixing sources to target weights: capped water-filling and a seeded draw of repeated documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.storage import stored

# A source's documents are ordered by hash in this many buckets, so that no task sorts a whole source.
BUCKET_BITS = 12


def word_count(text: str | Column) -> Column:
    """Number of words (runs of anything but space, tab, line feed and the like); null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (columns ``source_size``, ``weight``): shares of ``total`` by weight, capped.

    A source whose share exceeds ``max_epochs`` times its size is clamped there
    and its excess goes to the others by weight, round after round until no
    share is too large. If all sources together cannot give ``total``, every one
    ends at its cap. A null, zero or negative weight gets nothing.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.greatest(F.coalesce(F.col("weight"), F.lit(0)), F.lit(0)).cast("double")
    level, clamped = 0.0, -1
    while True:
        full = weight * F.lit(level) >= cap
        now = sources.agg(
            F.count_if(full).alias("clamped"), F.sum(F.when(full, cap)).alias("given"), F.sum(F.when(~full, weight)).alias("free")
        ).first()
        if now.clamped == clamped:
            return sources.withColumn("target", F.least(cap, weight * F.lit(level)))
        clamped = now.clamped
        if now.free:
            level = max(level, (total - (now.given or 0.0)) / now.free)


def draw_rule(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often every document is taken whole, and up to which hash once more.

    ``sized`` has source, size and place (a hash of the document); ``targets``
    adds source_size and target. The document at ``last_place`` gives only
    ``rest`` words of that further pass (shared if several rows lie there), so a
    source's total meets its target to the word.
    """
    rule = targets.withColumn("words", F.round("target").cast("long"))
    rule = rule.withColumn("epochs", F.expr("coalesce(words div nullif(source_size, 0), 0)"))
    rule = rule.withColumn("extra", F.expr("words - epochs * source_size"))
    running = lambda order, *by: F.sum("size").over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))

    sized = sized.where("size > 0").withColumn("bucket", F.shiftright("place", 63 - BUCKET_BITS))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")).withColumn("upto", running("bucket", "source"))
    cut = buckets.alias("b").join(rule.alias("r"), F.expr("b.source <=> r.source and upto > extra and upto - size <= extra"))
    cut = cut.selectExpr("b.source", "bucket", "extra - upto + size as wanted")
    near = sized.alias("s").join(cut.alias("c"), F.expr("s.source <=> c.source and s.bucket = c.bucket"))
    near = near.groupBy("s.source", "place").agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.first("wanted").alias("wanted"))
    last = near.withColumn("upto", running("place", "source")).where("upto > wanted and upto - size <= wanted")
    last = last.selectExpr("source", "place as last_place", "(wanted - upto + size) div n as rest")
    return rule.alias("r").join(last.alias("l"), F.expr("r.source <=> l.source"), "left").select("r.*", "last_place", "rest")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0,),
    share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Decide how many words of each document a mix takes; every input row and column stays.

    Sources in code-point order, null last, get ``weights`` in turn. The mix
    takes ``share`` times all words, no source more than ``max_epochs`` times.
    Adds (or replaces) the struct ``mix``: size, source_size, target, taken (words, repeats
    counted). Documents are whole repetitions plus one seeded partial pass; the
    pass ends inside one document per source. The choice follows from seed, id
    and text alone, so reruns agree. Empty and null texts have size 0 and are
    taken 0 times; rows that repeat id and text are treated alike.
    """
    docs = docs.drop("mix")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 1)  # never negative
    sized = stored(
        docs.select(F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), place.alias("place")),
        "document-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sources = stored(sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rule = stored(draw_rule(sized, fill_targets(sources, share * total, max_epochs)), "draw-rule").select(F.struct("*").alias("rule"))

    found, size = rule["rule"], word_count(F.col(text_column))
    once_more = F.when(place < found["last_place"], size).when(place == found["last_place"], F.least(size, found["rest"])).otherwise(0)
    taken = (found["epochs"] * size + once_more).cast("long")
    mix = F.struct(size.alias("size"), found["source_size"].alias("source_size"), found["target"].alias("target"), taken.alias("taken"))
    return docs.join(rule, docs[source_column].eqNullSafe(found["source"])).select(docs["*"], mix.alias("mix"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as ``mix.taken`` holds its words, to the nearest whole number, without ``mix``."""
    copies = F.round(F.try_divide("mix.taken", "mix.size")).cast("int")
    repeated = mixed.withColumn("mix", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
    return repeated.drop("mix")
