"""Jobs that mend stored tables: the event log, the window metrics and the dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.encode import event_message_json
from changefeed.operators.metrics import METRIC_COLUMNS, window_metrics
from changefeed.operators.validate import invalid_events, valid_events
from changefeed.plans.metrics import status_metrics_5m_hourly_stream
from changefeed.schemas import LOG_COLUMNS, WIRE_FIELDS
from changefeed.session import new_run_dir, staged, use_utc
from changefeed.sources.tables import accepted_messages, decoded_messages, event_log, one_per_position
from changefeed.streaming.metrics import read_metrics_table

#: How long a window stays open after its end, as in the metrics job.
DELAY = "INTERVAL 10 MINUTES"


def repair_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as a new table with every event once, under its earliest ingest time.

    Rows without an event id, order id or op were never validated and go to a quarantine table.
    """
    use_utc(spark)
    run = new_run_dir(spark, "repaired-log")
    log = event_log(spark, data_dir)
    invalid_events(log).write.parquet(f"{run}/quarantine")
    once = valid_events(log).groupBy(*WIRE_FIELDS).agg(F.min("ingest_time").alias("ingest_time"))
    once.select(*LOG_COLUMNS).write.parquet(f"{run}/orders_bronze")
    return spark.read.schema(log.select(*LOG_COLUMNS).schema).parquet(f"{run}/orders_bronze")


def closed_windows(events: DataFrame) -> DataFrame:
    """The metrics of all windows that ended at least ``DELAY`` before the newest event."""
    newest = events.agg(F.max("event_time")).scalar()
    return window_metrics(events).where(F.col("window_end") <= newest - F.expr(DELAY)).select(*METRIC_COLUMNS)


def replace_days(spark: SparkSession, windows: DataFrame, table_dir: str) -> None:
    """Write whole days of windows into a metrics table; days that ``windows`` lacks keep their rows."""
    by_day = windows.withColumn("window_day", F.to_date("window_start")).repartition("window_day")
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_day").parquet(table_dir)


def repair_late_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the hourly stream's metrics for events that it dropped as late; list the corrected rows.

    The stored table is copied by day, and only days with a correction are replaced in the copy.
    """
    use_utc(spark)
    table = f"{new_run_dir(spark, 'repaired-metrics')}/orders_status_metrics_5m"
    stored = status_metrics_5m_hourly_stream(spark, data_dir)
    replace_days(spark, stored, table)
    true = staged(closed_windows(decoded_messages(spark, data_dir)), "true-metrics")
    before = read_metrics_table(spark, table).select(
        "window_start", F.col("status").alias("stored_status"),
        F.col("order_count").alias("stored_count"), F.col("total_amount").alias("stored_amount"),
    )
    same = (true["window_start"] == before["window_start"]) & true["status"].eqNullSafe(before["stored_status"])
    differs = F.col("stored_count").isNull() | (F.col("stored_count") != F.col("order_count"))
    differs |= ~F.col("stored_amount").eqNullSafe(F.col("total_amount"))
    corrections = staged(
        true.join(before, same, "left").where(differs).select(
            true["window_start"], "window_end", "status", F.coalesce("stored_count", F.lit(0)).alias("stored_count"),
            "order_count", "stored_amount", "total_amount",
        ),
        "metric-corrections",
    )
    days = corrections.select(F.to_date("window_start").alias("day")).distinct()
    replace_days(spark, true.join(days, F.to_date("window_start") == F.col("day"), "left_semi"), table)
    return corrections


def backfill_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics table filled from event log and topic together, each event once, closed windows only."""
    use_utc(spark)
    table = f"{new_run_dir(spark, 'metrics-history')}/orders_status_metrics_5m"
    log, topic = valid_events(event_log(spark, data_dir)), accepted_messages(spark, data_dir)
    events = log.select(*WIRE_FIELDS).unionByName(topic.select(*WIRE_FIELDS)).where(F.col("event_time").isNotNull())
    replace_days(spark, closed_windows(events.distinct()), table)
    return read_metrics_table(spark, table)


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected messages that lack only a usable order id, which their key holds.

    The recovered events are written as keyed messages, ready to be ingested
    again, and those beyond recovery to a dead-letter folder.
    """
    use_utc(spark)
    run = new_run_dir(spark, "redriven")
    rejected = one_per_position(invalid_events(decoded_messages(spark, data_dir, "kafka_key", "value")))
    number = F.when(F.col("kafka_key").rlike(r"\A[0-9]+\z"), F.expr("try_cast(kafka_key AS BIGINT)"))
    usable = F.col("order_id").isNull() & F.col("event_id").isNotNull() & F.col("op").isNotNull() & number.isNotNull()
    judged = staged(rejected.withColumns({"usable": usable, "key_id": number}), "dead-letters")
    recovered = judged.where("usable").withColumn("order_id", F.col("key_id"))
    body = event_message_json(*(F.col(c) for c in WIRE_FIELDS))
    recovered.select(F.col("kafka_key").alias("key"), body.alias("value")).write.parquet(f"{run}/messages")
    judged.where(~F.col("usable")).select("kafka_key", "value").write.parquet(f"{run}/orders_dlq")
    return recovered.select("kafka_partition", "kafka_offset", *WIRE_FIELDS)
