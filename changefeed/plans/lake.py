"""The daily run from topic to lake tables, and the data-quality run over them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.schemas import DETAIL_COLUMNS, KNOWN_OPS, KNOWN_STATUSES, LOG_COLUMNS, REQUIRED_FIELDS
from changefeed.session import new_run_dir, use_utc
from changefeed.sources.messages import read_message_files
from changefeed.sources.sinks import read_dead_letters, start_log
from changefeed.sources.tables import add_columns, create_tables, event_log, find_partitions, state_table, table_path
from changefeed.streaming.details import start_detailed_log
from changefeed.streaming.ingest import IngestPaths, run_ingest, wait_all
from changefeed.streaming.metrics import stream_window_metrics


def load_topic(
    spark: SparkSession, topic: str, database: str, location: str, state: DataFrame | None, log: DataFrame | None
) -> IngestPaths:
    """Bring new messages of a topic into the lake tables of ``database`` under ``location``.

    Creates the tables if absent, with the rows of ``state`` and ``log``.  Each
    of the three streaming queries has a checkpoint of its own, so another run
    continues where this one ended.  Fails if one of them does, or if the state
    table ends empty.
    """
    create_tables(spark, database, location)
    paths = IngestPaths.under(location)
    run_ingest(spark, read_message_files(spark, topic), paths, state, initial_log=log)
    windows = stream_window_metrics(read_message_files(spark, topic)).withColumn("window_day", F.to_date("window_start"))
    metrics = (
        windows.writeStream.outputMode("append")
        .option("checkpointLocation", f"{paths.checkpoint_dir}/metrics")
        .partitionBy("window_day")
        .trigger(availableNow=True)
        .toTable(f"{database}.orders_status_metrics_5m")
    )
    wait_all(metrics)
    find_partitions(spark, database)
    if spark.table(f"{database}.orders_current").isEmpty():
        raise ValueError("state table is empty")
    return paths


def load_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into new lake tables that start with the stored log and state; rows before and after."""
    use_utc(spark)
    location = new_run_dir(spark, "lake")
    database = f"lake_{uuid.uuid4().hex[:12]}"
    log, state = event_log(spark, data_dir), state_table(spark, data_dir)
    paths = load_topic(spark, table_path(data_dir, "orders_raw"), database, f"{location}/tables", state, log)
    # The state before and the log before are the inputs; the other two start empty.
    sides = {
        "orders_bronze": (log, spark.table(f"{database}.orders_bronze")),
        "orders_current": (state, spark.table(f"{database}.orders_current")),
        "orders_status_metrics_5m": (None, spark.table(f"{database}.orders_status_metrics_5m")),
        "orders_dlq": (None, read_dead_letters(spark, paths.dlq_dir)),
    }
    rows = [(name, before.count() if before else 0, after.count()) for name, (before, after) in sides.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def evolve_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the members that producers send beyond the wire schema to the stored log, and bring in the topic with them.

    The log's earlier files stay as they are and read as null in the new columns.
    """
    use_utc(spark)
    location = new_run_dir(spark, "wider-log")
    database = f"lake_{uuid.uuid4().hex[:12]}"
    create_tables(spark, database, location)
    log_dir = IngestPaths.under(location).log_dir
    start_log(event_log(spark, data_dir), log_dir)
    add_columns(spark, f"{database}.orders_bronze", DETAIL_COLUMNS)
    topic = read_message_files(spark, table_path(data_dir, "orders_raw"))
    wait_all(start_detailed_log(topic, log_dir, f"{location}/checkpoint"))
    find_partitions(spark, database, ("orders_bronze",))
    return spark.table(f"{database}.orders_bronze").select(*LOG_COLUMNS, *DETAIL_COLUMNS)


def _holds(check: Column) -> Column:
    return F.coalesce(check, F.lit(False))


def log_checks() -> dict[str, Column]:
    """What must hold for a row of the event log."""
    required = F.lit(True)
    for name in REQUIRED_FIELDS:
        required &= F.col(name).isNotNull()
    return {
        "required": required,
        "known_op": _holds(F.col("op").isin(*KNOWN_OPS)),
        "known_status": _holds(F.col("status").isin(*KNOWN_STATUSES)),
        "event_time": _holds(F.col("event_time") <= F.col("ingest_time")),
    }


def state_checks() -> dict[str, Column]:
    """What must hold for a row of the state table, given the number of rows (``same_key``) with its key."""
    return {
        "unique_key": F.col("order_id").isNotNull() & (F.col("same_key") == 1),
        "known_status": _holds(F.col("status").isin(*KNOWN_STATUSES)),
        "event_time": _holds(F.col("event_time") <= F.col("updated_at")),
    }


def quarantine(rows: DataFrame, checks: dict[str, Column], path: str) -> DataFrame:
    """Write the rows that break a check to ``path``, with ``failed_checks``; how many rows break each one.

    Returns ``check_name``, ``checked_rows`` and ``failed_rows`` for every check.
    """
    failed = F.filter(F.array(*(F.when(~holds, F.lit(name)) for name, holds in checks.items())), lambda c: c.isNotNull())
    judged = rows.withColumn("failed_checks", failed)
    judged.where(F.size("failed_checks") > 0).write.parquet(path)
    counts = judged.agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(F.array_contains("failed_checks", name)).alias(name) for name in checks),
    )
    entries = F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failed_rows")) for name in checks))
    return counts.select("checked_rows", F.inline(entries)).select("check_name", "checked_rows", "failed_rows")


def check_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of log and state that break each check, and write them to quarantine tables."""
    use_utc(spark)
    run = new_run_dir(spark, "quarantine")
    state = state_table(spark, data_dir)
    repeats = state.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count("*").alias("same_key"))
    reports = {
        "orders_bronze": quarantine(event_log(spark, data_dir), log_checks(), f"{run}/orders_bronze"),
        "orders_current": quarantine(state.join(repeats, "order_id", "left"), state_checks(), f"{run}/orders_current"),
    }
    bronze, current = (df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items())
    return bronze.unionByName(current)
