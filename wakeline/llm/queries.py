"""Predefined queries that run the corpus operators on a directory with ``documents`` and ``conversations`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from wakeline.llm import (
    chat,
    exact_dedup,
    jaccard,
    mixing,
    packing,
    passages,
    pseudonyms,
    quality,
    suffix_dedup,
)
from wakeline.llm.corpus import select_id_and_text, deduplicate_by_id
from wakeline.llm.token_counts import count_tokens
from wakeline.llm.tokenizer import TokenizerFile
from wakeline.sources.inputs import require_input, table_path

MIX = mixing.MixConfig(weights=(5, 2, 1), max_epochs=3)
CLOSE_COPIES = jaccard.Similarity(shingle_words=3, min_percent=90)

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.wakeline.pseudonyms.secret"
_PUBLIC_TRIAL_KEY = "public key for trial runs"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(require_input(spark, table_path(data_dir, "documents")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters for training."""
    return quality.assess_quality(read_documents(spark, data_dir))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's placement."""
    return packing.pack_pieces(
        tokenize_with_checksums(read_documents(spark, data_dir)).drop("ids")
    )


def tokenize_with_checksums(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents with the default tokenizer, adding a checksum of each chunk's token ids."""
    return packing.tokenize_and_split(docs, TokenizerFile.read()).withColumn(
        "ids_crc32", crc32("ids")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that are exact or near duplicates of a passage in an earlier document."""
    return passages.remove_repeated_passages(read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = count_tokens(read_documents(spark, data_dir), TokenizerFile.read())
    return counts.withColumn("over_limit", col("n_tokens") > packing.CAPACITY)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant, and add loss masks."""
    return chat.rotate_perspectives(
        spark.read.parquet(require_input(spark, table_path(data_dir, "conversations")))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.plan_mix(read_documents(spark, data_dir), MIX)


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document.

    Set ``PSEUDONYM_KEY_SETTING`` for real data. The default key is public, so anyone could restore the values.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _PUBLIC_TRIAL_KEY).encode()
    pseudonymized = pseudonyms.pseudonymize(read_documents(spark, data_dir), key)
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pii_spans").cast("long").alias("n_replaced"),
        "pii_spans",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document removal statistics."""
    return suffix_dedup.remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    docs = read_documents(spark, data_dir)
    digests = select_id_and_text(deduplicate_by_id(docs)).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and near-duplicate count (Jaccard similarity >= 0.9 on three-word shingles)."""
    return jaccard.count_links(read_documents(spark, data_dir), CLOSE_COPIES)
