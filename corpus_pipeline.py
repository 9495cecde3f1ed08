"""From raw documents to training data: the stages in order, each a table on shared storage.

    quality rules     reject poor documents
    near duplicates   keep one document of each group
    personal data     mask e-mail and IP addresses, card and phone numbers
    source mix        repeat and drop documents until the sources have their target weights
    tokens            encode the text for training
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credence.llm.mixing import mix_sources, repeat_documents
from credence.llm.near_duplicates import drop_near_duplicates
from credence.llm.personal_data import find_personal_data, mask_personal_data
from credence.llm.quality_rules import MAX_FITTING_ROWS, judge_quality
from credence.llm.queries import labelled_texts
from credence.llm.storage import stored
from credence.llm.tokens import encode_texts, read_model
from credence.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the labels of ``folder``."""
    return judge_quality(docs, labelled_texts(spark, folder, "quality", MAX_FITTING_ROWS)).where("quality.kept").drop("quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return drop_near_duplicates(docs, words=5, percent=80)


def mask_private_details(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind in brackets."""
    return mask_personal_data(find_personal_data(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A mix of 1.5 times the words in which sources weigh 3, 1, 2 in turn and none is read more than twice."""
    return repeat_documents(mix_sources(docs, weights=(3.0, 1.0, 2.0), share=1.5, max_epochs=2.0))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_texts(docs, read_model())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_private_details),
    ("source mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
