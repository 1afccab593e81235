"""Five-minute status metrics and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.functions.decode import body_is_object
from changefeed.operators.metrics import tag_late_rows, watermarked_batches, window_metrics
from changefeed.operators.validate import is_valid
from changefeed.schemas import KNOWN_STATUSES
from changefeed.session import new_run_dir, use_utc
from changefeed.sources.tables import accepted_messages, decoded_messages
from changefeed.streaming.metrics import read_metrics_table


def status_metrics_5m_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount per five-minute event-time window and status, every window."""
    use_utc(spark)
    return window_metrics(decoded_messages(spark, data_dir))


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_messages(spark, data_dir, "broker_time").withColumn(
        "broker_hour", F.date_trunc("hour", F.col("broker_time"))
    )


def status_metrics_5m_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows the metrics stream emits when fed hour by hour of broker time.

    They are written to a new metrics table, partitioned by the day of
    ``window_start``, and read back from it.
    """
    use_utc(spark)
    windows = watermarked_batches(_hourly(spark, data_dir), "broker_hour")
    path = new_run_dir(spark, "hourly-metrics")
    by_day = windows.withColumn("window_day", F.to_date("window_start")).repartition("window_day")
    by_day.write.partitionBy("window_day").parquet(path)
    return read_metrics_table(spark, path)


def late_dropped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the hourly metrics stream drops as late."""
    use_utc(spark)
    tagged = tag_late_rows(_hourly(spark, data_dir), "broker_hour")
    return tagged.filter("late").select(
        "kafka_partition",
        "kafka_offset",
        "broker_hour",
        "event_time",
        "status",
        "window_start",
        F.col("drop_before").alias("watermark"),
    )


def daily_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per status from the five-minute metrics."""
    use_utc(spark)
    m = status_metrics_5m_batch(spark, data_dir)
    return m.groupBy(F.to_date("window_start").alias("day"), "status").agg(
        F.count("*").alias("windows"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_amount").alias("total_amount"),
        # Greatest count, ties to the earliest window.
        F.max_by("window_start", F.struct(F.col("order_count"), (-F.unix_micros("window_start")))).alias(
            "busiest_window_start"
        ),
    )


def validated_status_metrics_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute metrics over accepted creates/updates, each event id once."""
    use_utc(spark)
    accepted = accepted_messages(spark, data_dir).filter(
        F.col("event_time").isNotNull() & F.col("op").isin("c", "u")
    )
    first = Window.partitionBy("event_id").orderBy("kafka_partition", "kafka_offset")
    once = accepted.withColumn("_n", F.row_number().over(first)).filter("_n = 1")
    win = F.window("event_time", "5 minutes")
    agg = once.groupBy(win.alias("w"), "status").agg(
        F.count("*").alias("order_count"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "status", "order_count", "total_amount", "distinct_orders",
    )


def dead_letter_rate_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rejected messages per five minutes of broker time."""
    use_utc(spark)
    decoded = decoded_messages(spark, data_dir, "broker_time", "value")
    rejected = ~is_valid()
    agg = decoded.groupBy(F.window("broker_time", "5 minutes").alias("w")).agg(
        F.count("*").alias("messages"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(rejected & ~body_is_object(F.col("value"))).alias("bad_body"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        "messages",
        "rejected",
        "bad_body",
        (F.col("rejected") / F.col("messages")).cast("double").alias("reject_share"),
    )


def window_volume_outliers(spark: SparkSession, data_dir: str, k: float = 5.0) -> DataFrame:
    """Windows whose count strays more than ``k`` MADs from the status median."""
    use_utc(spark)
    m = status_metrics_5m_batch(spark, data_dir).filter(F.col("status").isin(list(KNOWN_STATUSES)))
    med = m.groupBy("status").agg(F.median("order_count").alias("median_count"))
    dev = m.join(med, "status").withColumn("_dev", F.abs(F.col("order_count") - F.col("median_count")))
    mad = dev.groupBy("status").agg(F.median("_dev").alias("mad"))
    return (
        dev.join(mad, "status")
        .filter((F.col("mad") > 0) & (F.col("_dev") > F.lit(k) * F.col("mad")))
        .select("window_start", "status", "order_count",
                F.col("median_count").cast("double"), F.col("mad").cast("double"))
    )
