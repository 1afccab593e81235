"""Prepares a folder's ``documents`` for training, stage by stage.

Each stage takes the documents that the one before it left and returns those
that stay, with the columns of ``documents``; the last one returns their places
in training sequences.  Every stage's result is written to shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.llm import jaccard, line_dedup, packing, secret_scan, toxicity
from changefeed.session import discard, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit_on_labels(docs, labels)
    return docs.where(toxicity.toxicity_of("text", model)["score"] < toxicity.TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier line nearly equals."""
    cleaned = line_dedup.remove_repeated_lines(docs).where(F.size("removed") > 0).dropDuplicates(["doc_id"])
    left = cleaned.select("doc_id", F.col("text").alias("left_text"))
    text = F.coalesce("left_text", "text")
    return with_text(docs.join(left, "doc_id", "left"), text, docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; texts without words all stay."""
    groups = jaccard.similar_groups(docs)
    copies = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    masked = secret_scan.mask(F.col("text"))
    return with_text(docs, masked, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents and their places in sequences of 2048 tokens."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.pack(docs, tokenizer, capacity=2048, keep_ids=True)


def with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``docs`` with another text, and a character count that fits it."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    before = []
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
        discard(*before)
        before = [docs]
    return docs
