"""Each document operator over the whole ``documents`` table of a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm import byte_bpe, class_model, exact_dedup, jaccard, line_dedup, packing, personal_data, quality, secret_scan, toxicity, word_bpe
from changefeed.llm.text import bucket_of, count_kind, read_documents, spans_as_text


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document is in, and the one of it that stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    judged = quality.judge(read_documents(spark, data_dir))
    n = F.col("n_words")
    return judged.withColumn("base_failed", (n < 10) | (100 * F.col("n_repeat_words") > 20 * n))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = secret_scan.find_secrets(read_documents(spark, data_dir))
    return span_digest(found, "secrets", secret_scan.PATTERN_KINDS)


def span_digest(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Per document the number of spans of each of ``kinds``, a digest of those, and all spans as text."""
    of_kinds = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(count_kind(F.col(spans), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans_as_text(of_kinds), 256).alias("base_sha256"),
        spans_as_text(F.col(spans)).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.pack(read_documents(spark, data_dir), tokenizer, capacity=2048)


def encoding_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    encoded = byte_bpe.encode_texts(
        read_documents(spark, data_dir),
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken",
        byte_bpe.ids_and_digest,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    return encoded.select("doc_id", "encoded.*")


def word_encoding_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids under a word vocabulary, and of the text that they decode to."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return word_bpe.text_digests(read_documents(spark, data_dir), tokenizer)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out quarter."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit_on_labels(docs, labels.where(bucket_of("doc_id", 4) != 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        (bucket_of("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
        spans_as_text(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data.find_personal_data(read_documents(spark, data_dir))
    return span_digest(found, "spans", personal_data.PATTERN_KINDS)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a class-based model of nine tenths of them."""
    docs = read_documents(spark, data_dir)
    scored = class_model.score_texts(docs, learn=bucket_of("doc_id", 10) != 0)
    return scored.withColumn("held_out", bucket_of("doc_id", 10) == 0)


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus nearly equals."""
    return line_dedup.remove_repeated_lines(read_documents(spark, data_dir))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document is in, by nine tenths of its three-word shingles."""
    return jaccard.similar_groups(read_documents(spark, data_dir), width=3, percent=90)
