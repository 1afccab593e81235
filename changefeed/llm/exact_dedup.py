"""Exact duplicates: texts that are equal when white space is left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm.text import WHITE_SPACE, whole_text
from changefeed.session import staged


def content_hash(text: Column) -> Column:
    """128 bits that equal texts share."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents of equal text and choose the one of each group that stays.

    Texts are equal when they are the same bytes after white space is deleted.
    Of a group, the document with the most characters in its original text
    stays, the smallest id on a tie.  Documents are grouped by a 128-bit hash.
    Comparing the texts of each hash shows which hashes belong to several
    texts, and documents with such a hash are grouped by the text as well.

    The comparison is an aggregate over the text, which folds copies together
    before the shuffle: a text held by a third of all documents travels once
    per input split.  Only hashes and ids meet again in the join that gives
    every document its group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``.  Null and blank texts form one group.  Rows that
    repeat an id count as separate copies; all rows of the chosen id are kept.
    An empty table gives an empty result.
    """
    read = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.length(whole_text(text)).alias("length"),
        F.regexp_replace(whole_text(text), f"{WHITE_SPACE}+", "").alias("bare"),
    )
    hashed = staged(
        read.select("*", content_hash(F.col("bare")).alias("hash"), F.sha2("bare", 256).alias("text_sha256")),
        "document-hashes",
    )
    compared = hashed.select("hash", "bare").distinct()
    # Written first, so that Spark knows how few these are before it plans the join with the texts.
    shared = staged(
        compared.groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("hash"), "shared-hashes"
    )
    alone = hashed.join(shared, "hash", "left_anti").withColumn("other", F.lit(""))
    apart = hashed.join(shared, "hash", "left_semi").withColumn("other", F.col("bare"))
    members = alone.unionByName(apart).select("doc_id", "length", "hash", "other", "text_sha256")
    groups = (
        members.groupBy("hash", "other", "length")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))
        .groupBy("hash", "other")
        .agg(
            F.sum("copies").alias("group_size"),
            F.min(F.struct(-F.col("length"), "first_id"))["first_id"].alias("keep_id"),
        )
    )
    return members.join(groups, ["hash", "other"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
