"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes the session and the folder, and returns a row for each
row of the table it judges, with figures that make results easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    alignment,
    chats,
    decontamination,
    language_model,
    languages,
    licences,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_counts,
    tokens,
    url_rules,
)
from marquee.llm.storage import stored


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, which items, and whether that is too much."""
    found = decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and the one document of it to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document's tokens stands in which training sequence."""
    pieces = tokens.token_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in each document: how much of each fixed format, and where all of it stands."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind))
    fixed = F.filter("spans", lambda s: s["kind"].isin(*personal_data.FORMATS))
    return found.select(
        "doc_id",
        *(number(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.FORMATS),
        F.sha2(written(fixed).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document, and whether it is fit for training.

    Documents of fewer than 10 words, or with more than a fifth of their words in repeated passages, fail
    without regard to the model.
    """
    docs = _table(spark, folder, "documents")
    found = quality.quality(docs, quality.train(docs, _table(spark, folder, "labels")))
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return found.select("doc_id", *quality.COUNTS, failed.alias("base_failed"), (~failed & F.col("fit")).alias("kept"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of nine tenths of them; the others are held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    found = language_model.text_scores(_table(spark, folder, "documents"), ~held_out)
    held_out = (~F.col("learn")).alias("held_out")
    return found.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes; ``score`` is the largest share of a notice, 1 for a phrase.

    A phrase always gives its label, also within a longer notice: the text of CC BY-NC names CC BY, too.
    """
    found = licences.licence_notices(_table(spark, folder, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts, phrases = F.col("places.start"), F.col("places.label")
    covered = F.coalesce(F.array_max("notices.covered"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(phrases).alias("base_labels"),
        listed(F.concat(phrases, F.col("notices.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(covered).alias("score"),
    )


#: Addresses that are not to be crawled, and exceptions.
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, and the rule for addresses that says so."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judged_urls(pages, url_rules.rule_table(spark, URL_RULES)).drop("url")


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and every page; rows of documents have a ``doc_id``, of pages a ``page_id``.

    A document declares its language in ``lang`` and comes from a source, as a page does from a host. ``kept``
    marks texts that read like labelled ones of their language, or all if none are labelled.
    """
    docs, pages = _table(spark, folder, "documents"), _table(spark, folder, "pages")
    model = languages.train(docs)
    none = F.lit(None).cast("long")
    texts = docs.select("doc_id", none.alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    visible = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    stated = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    sites = pages.select(
        none.alias("doc_id"), "page_id", visible.alias("text"), stated.alias("declared"), url_rules.host_of("url").alias("host")
    )
    found = languages.identified(texts.union(sites), model, keys=["doc_id", "page_id"])
    return found.withColumn("kept", F.coalesce("fits", F.lit(True))).drop("fits")


def training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations as training text, without snapshots of longer ones."""
    return chats.rendered_conversations(_table(spark, folder, "conversations"))


#: Tokens that fit the context of the models that documents are counted for.
TOKEN_LIMIT = 1024


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it is too long for one context."""
    found = token_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how usual its links are in all of them."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    found = alignment.token_alignments(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = stored(found.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return alignment.with_link_counts(found, alignment.link_counts(found)).drop("links")
