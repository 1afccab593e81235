"""File statistics and compaction planning over a table's file listing.

A listing has one row per file with ``table_name``, ``content`` (0 data,
1 delete file), ``partition_day``, ``record_count`` and ``file_size_in_bytes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default target size of a compacted file: 512 MiB.
TARGET_FILE_BYTES = 536_870_912
# A data file below this share of the target is a compaction candidate.
SMALL_FILE_SHARE = 0.75


def file_stats(listing: DataFrame, by: str = "table_name") -> DataFrame:
    """Files, rows and bytes per table; zero-row files count as files."""
    return listing.groupBy(by).agg(
        F.count("*").alias("file_count"),
        F.sum("record_count").alias("total_rows"),
        F.sum("file_size_in_bytes").alias("total_bytes"),
    )


def compaction_plan(listing: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Small data files per table partition that a compaction would rewrite."""
    small = listing.filter(
        (F.col("content") == 0) & (F.col("file_size_in_bytes") < F.lit(target_bytes * SMALL_FILE_SHARE))
    )
    groups = small.groupBy("table_name", "partition_day").agg(
        F.count("*").alias("candidate_files"),
        F.sum("record_count").alias("candidate_rows"),
        F.sum("file_size_in_bytes").alias("candidate_bytes"),
    )
    planned = F.expr(f"CAST(ceil(candidate_bytes / {target_bytes}) AS BIGINT)")
    return groups.filter(F.col("candidate_files") >= 2).withColumn("planned_files", planned)


def partition_files(listing: DataFrame, table: str) -> DataFrame:
    """Files, empty files, rows and bytes per day partition of one table."""
    rows = listing.filter(F.col("table_name") == table)
    agg = rows.groupBy("partition_day").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("record_count") == 0).alias("empty_files"),
        F.sum("record_count").alias("rows"),
        F.sum("file_size_in_bytes").alias("bytes"),
    )
    return agg.withColumn("mean_file_bytes", (F.col("bytes") / F.col("files")).cast("double"))


def planned_file_count(total_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Output files for a rewrite of ``total_bytes`` (at least one)."""
    return max(1, -(-int(total_bytes) // int(target_bytes)))
