"""Ready-made jobs over the tables of a data folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.exact_duplicates import exact_duplicates, lower_ascii
from credence.llm.html_text import extract_main_text
from credence.llm.mixing import mix_sources
from credence.llm.near_duplicates import near_duplicates
from credence.llm.near_vectors import near_duplicate_vectors
from credence.llm.personal_data import FIXED, find_personal_data
from credence.llm.quality_rules import MAX_FITTING_ROWS, judge_quality
from credence.llm.resampling import MAX_TARGET_ROWS, resample
from credence.llm.sharding import assign_shards
from credence.llm.tokens import encode_texts, read_model
from credence.llm.toxicity import MAX_TRAINING_ROWS, judge_toxicity
from credence.sources.tables import read_table


def labelled_texts(spark: SparkSession, folder: str, label: str, rows: int, condition: str = "true") -> DataFrame:
    """(text, label) of ``rows`` labelled documents at most, chosen by a hash of their id."""
    labels = read_table(spark, folder, "labels").where(condition).where(f"{label} is not null").select("doc_id", label)
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(rows)
    return read_table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs, labelled_texts(spark, folder, "quality", MAX_FITTING_ROWS)).select("doc_id", "quality.*")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned without the fifth of the ids that is held out."""
    held_out = "crc32(cast(doc_id as string)) % 5 = 0"
    seen = f"not ({held_out})"
    toxic, ordinary = (labelled_texts(spark, folder, "toxic", MAX_TRAINING_ROWS, f"{seen} and toxic = {label}") for label in (1, 0))
    share = read_table(spark, folder, "labels").where(seen).agg(F.avg("toxic")).first()[0] or 0.0
    scored = judge_toxicity(read_table(spark, folder, "documents"), toxic.unionByName(ordinary), share)
    return scored.select(
        F.col("id").alias("doc_id"), F.coalesce(F.expr(held_out.replace("doc_id", "id")), F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance resampling towards the documents labelled as good, drawing the share of them among the labels."""
    share = read_table(spark, folder, "labels").agg(F.avg("quality")).first()[0] or 0.0
    good = labelled_texts(spark, folder, "quality", MAX_TARGET_ROWS, "quality = 1")
    return resample(read_table(spark, folder, "documents"), good, share).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group: three-word shingles, similarity 0.85 or more."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of each document: sources weigh 3, 1, 2 in turn, two epochs at most."""
    mixed = mix_sources(read_table(spark, folder, "documents"), weights=(3.0, 1.0, 2.0), share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "mix.*")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, each shard holding 32 MiB of text at most."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "_metadata.file_name", "_metadata.row_index")
    return assign_shards(docs, ["doc_id", "file_name", "row_index"], max_bytes=32 << 20).select("doc_id", "shard.*")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its direct links at cosine 0.95 or more and its group."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document; a place is kind:start:end."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    order = f"array_position(array({', '.join(map(repr, FIXED))}), s.kind)"
    places = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    every = f"array_sort(transform(concat(personal.fixed, personal.learned), s -> struct(s.start, {order} as o, s.end, s.kind)))"
    counts = [F.expr(f"cast(size(filter(personal.fixed, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in FIXED]
    return found.select("doc_id", *counts, F.sha2(places("personal.fixed"), 256).alias("base_sha256"), places(every).alias("spans"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), read_model())
    return encoded.select("doc_id", F.size("tokens").alias("n_tokens"), "tokens", "lossless")


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    text = extract_main_text(read_table(spark, folder, "pages"))
    return text.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all that share its text, A-Z read as a-z."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.sha2(lower_ascii("text"), 256).alias("text_sha256"))
    return exact_duplicates(docs).select("doc_id", "copies.keep_id", F.col("copies.size").alias("group_size"), "copies.kept", "text_sha256")
