"""Rewrite a Parquet table as fewer, larger files in a new location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.files import TARGET_FILE_BYTES, planned_file_count
from changefeed.session import staged


def data_file_listing(spark: SparkSession, path: str) -> DataFrame:
    """``path, length`` of every Parquet data file under ``path``.

    The binary-file source prunes the ``content`` column, so only the file
    listing is read, and zero-row files are listed too.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )


def compact_table(
    spark: SparkSession, source: str, target: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Copy ``source`` into ``target`` with the same rows in fewer or as many files.

    The output file count is the input bytes over the target size, rounded up,
    and never more than the input file count.  ``target`` must not exist; the
    source stays readable and untouched.  Returns the planned file count.
    """
    stats = data_file_listing(spark, source).agg(F.count("*").alias("n"), F.sum("length").alias("b")).first()
    files_before = int(stats["n"] or 0)
    n = max(1, min(planned_file_count(stats["b"] or 0, target_file_bytes), max(files_before, 1)))
    spark.read.parquet(source).coalesce(n).write.mode("errorifexists").parquet(target)
    return n


def partition_rows_and_files(spark: SparkSession, table: str, partition: str) -> DataFrame:
    """``rows`` and ``files`` (those that hold rows) of every partition of a catalog table."""
    files = spark.table(table).select(partition, F.col("_metadata.file_path").alias("file"))
    return files.groupBy(partition).agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))


def compact_partition(
    spark: SparkSession, table: str, partition: str, value: str, target: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite one partition of a catalog table as few files in the new folder ``target``.

    All other files stay as they are.  The table turns to the new files in one step, once
    they are complete, so a job that stops midway loses and doubles no row.
    """
    old = spark.table(table).where(F.col(partition) == value).drop(partition)
    files = [r[0] for r in old.select(F.col("_metadata.file_path")).distinct().collect()]
    if len(files) < 2:
        return
    length = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
    old.coalesce(min(len(files), planned_file_count(length, target_file_bytes))).write.parquet(target)
    spark.sql(f"ALTER TABLE {table} PARTITION ({partition} = '{value}') SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)


def compact_new_files(spark: SparkSession, table: str, partition: str, value: str, target: str) -> DataFrame:
    """Compact the partition of new files, and report ``rows``, ``files_before`` and ``files_after`` of each partition."""
    before = staged(partition_rows_and_files(spark, table, partition), "files-before")
    compact_partition(spark, table, partition, value, target)
    after = partition_rows_and_files(spark, table, partition)
    return after.withColumnRenamed("files", "files_after").join(
        before.select(partition, F.col("files").alias("files_before")), partition
    ).select(partition, "rows", "files_before", "files_after")


def written_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """One row: ``file_count``, ``total_rows``, ``total_bytes`` of a written table."""
    listing = data_file_listing(spark, path).agg(
        F.count("*").alias("file_count"), F.sum("length").alias("total_bytes")
    )
    rows = spark.read.parquet(path).agg(F.count("*")).scalar()
    return listing.select("file_count", rows.cast("bigint").alias("total_rows"), "total_bytes")
