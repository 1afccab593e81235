"""Word and span conventions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words; all others belong to words.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole_text(text: str | Column) -> Column:
    """The text, null as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order, as an array."""
    return F.array_remove(F.split(text, f"{WHITE_SPACE}+"), "")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def bucket_of(doc_id: str, buckets: int) -> Column:
    """A stable fold number from the id: its CRC-32 as text, modulo ``buckets``."""
    return F.crc32(F.col(doc_id).cast("string")) % buckets


def spans_as_text(spans: Column) -> Column:
    """Spans (structs of kind, start, end) as ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
