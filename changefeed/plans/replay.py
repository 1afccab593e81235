"""Hourly replay of the topic through the ingest merge, and its reports.

Micro-batches are the UTC hours of broker time that hold messages.  Each
batch's valid messages are first appended to an event log folder (tagged with
the batch hour), then the batches are merged in hour order into the
stored state by the per-key fold of :mod:`changefeed.operators.replay`, which
gives exactly the state a batch-by-batch run leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.replay import outcome_totals, replay_changes, replay_trace
from changefeed.schemas import LOG_COLUMNS, STATE_COLUMNS
from changefeed.session import new_run_dir, use_utc
from changefeed.sources.state import create_state, merge_backlog
from changefeed.sources.tables import accepted_messages, state_table


def hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages (copies count) tagged with their batch hour."""
    return accepted_messages(spark, data_dir, "broker_time").withColumn(
        "batch_hour", F.date_trunc("hour", F.col("broker_time"))
    )


def append_hourly_log(spark: SparkSession, changes: DataFrame, log_dir: str) -> DataFrame:
    """Append every batch's valid rows to the event log, tagged with the batch hour.

    ``ingest_time`` is the processing time of the append.  Hours without valid
    rows contribute no rows.  Returns the log as written.
    """
    (
        changes.withColumn("ingest_time", F.current_timestamp())
        .select(*LOG_COLUMNS, "batch_hour")
        .write.mode("errorifexists")
        .parquet(log_dir)
    )
    return spark.read.parquet(log_dir)


def replayed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's valid messages as a new event log, tagged with their batch hour."""
    use_utc(spark)
    log_dir = f"{new_run_dir(spark, 'hourly-replay')}/orders_bronze"
    return append_hourly_log(spark, hourly_changes(spark, data_dir), log_dir)


def ingest_hourly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state after the hourly micro-batches, starting from the stored state."""
    log = replayed_log(spark, data_dir)
    return replay_changes(state_table(spark, data_dir), log, "batch_hour").select(*STATE_COLUMNS)


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates, deletes and ignored changes over the hourly replay."""
    log = replayed_log(spark, data_dir)
    return outcome_totals(replay_trace(state_table(spark, data_dir), log, "batch_hour"))


def resurrected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders a batch deleted that a later, older event brought back."""
    log = replayed_log(spark, data_dir)
    trace = replay_trace(state_table(spark, data_dir), log, "batch_hour")
    back = trace.filter(F.col("result.deleted_batch").isNotNull() & (F.size("result.rows") > 0))
    return back.select(
        "order_id",
        F.col("result.deleted_batch").alias("deleted_hour"),
        F.col("result.deleted_time").alias("delete_event_time"),
        F.element_at("result.rows", 1)["event_time"].alias("final_event_time"),
        F.element_at("result.rows", 1)["last_event_id"].alias("final_event_id"),
    )


def merge_by_key_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly merge on a state table kept in parts; the outcomes and size of every part that an hour changes."""
    use_utc(spark)
    path = f"{new_run_dir(spark, 'parted-state')}/orders_current"
    create_state(state_table(spark, data_dir), path)
    return merge_backlog(hourly_changes(spark, data_dir), "batch_hour", path).withColumnRenamed("batch", "batch_hour")
