"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the
folder of tables, and returns the documents that it keeps, with the same columns.
The last one returns the pieces of the training sequences. ``run`` applies all of
them, each written to the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, languages, near_duplicates, packing, personal_data, tokens
from marquee.llm.storage import stored, without_ids

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like labelled texts of their language; all documents if none are labelled."""
    texts = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = languages.identified(texts, languages.train(docs), keys=["doc_id"])
    return without_ids(docs, "doc_id", found.filter("NOT fits").select("doc_id"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat items of the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    clean = personal_data.without_personal_data(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, with their places in sequences of 2048."""
    return packing.pack(tokens.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES: list[tuple[str, Stage]] = [
    ("known language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
