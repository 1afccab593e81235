"""Table maintenance: file statistics, compaction and the data check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators import files
from changefeed.session import new_run_dir, use_utc
from changefeed.sources.compaction import compact_table, written_file_stats
from changefeed.sources.tables import read_table, table_path


# DuckDB statements of the listing reports, as cross-checks.
FILE_STATS_SQL = """
SELECT table_name, count(*) AS file_count, sum(record_count) AS total_rows, sum(file_size_in_bytes) AS total_bytes
FROM lake_files GROUP BY table_name
"""

COMPACTION_PLAN_SQL = """
SELECT table_name, partition_day, count(*) AS candidate_files, sum(record_count) AS candidate_rows,
       sum(file_size_in_bytes) AS candidate_bytes, CAST(ceil(sum(file_size_in_bytes) / 536870912) AS BIGINT) AS planned_files
FROM lake_files WHERE content = 0 AND file_size_in_bytes < 536870912 * 0.75
GROUP BY table_name, partition_day HAVING count(*) >= 2
"""

METRICS_PARTITION_FILES_SQL = """
SELECT partition_day, count(*) AS files, count(*) FILTER (WHERE record_count = 0) AS empty_files,
       sum(record_count) AS rows, sum(file_size_in_bytes) AS bytes, sum(file_size_in_bytes) / count(*) AS mean_file_bytes
FROM lake_files WHERE table_name = 'orders_status_metrics_5m' GROUP BY partition_day
"""

def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """File count, rows and bytes per lake table from its file listing."""
    use_utc(spark)
    return files.file_stats(read_table(spark, data_dir, "lake_files"))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small data files per table partition and the files a rewrite would write."""
    use_utc(spark)
    return files.compaction_plan(read_table(spark, data_dir, "lake_files"))


def metrics_partition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File layout of the day-partitioned metrics table."""
    use_utc(spark)
    return files.partition_files(read_table(spark, data_dir, "lake_files"), "orders_status_metrics_5m")


def maintain_tables(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = ("orders_bronze", "orders_current"),
    target_file_bytes: int = files.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the log and the state table into new folders, then report their files."""
    use_utc(spark)
    run = new_run_dir(spark, "maintenance")
    reports = []
    for name in tables:
        target = f"{run}/{name}"
        compact_table(spark, table_path(data_dir, name), target, target_file_bytes)
        reports.append(written_file_stats(spark, target).withColumn("table_name", F.lit(name)))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.select("table_name", "file_count", "total_rows", "total_bytes")
