"""Traffic, lag and fulfillment analytics over the topic and the log.

Distinct counts are exact two-phase aggregates (Spark de-duplicates
``(group, value)`` map-side before the shuffle), which meets any relative
error bound.  Quantiles use ``percentile_approx`` with accuracy 10,000, whose
rank error is at most n / 10,000 and whose answers are values of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.operators.validate import valid_events
from changefeed.session import use_utc
from changefeed.sources.tables import accepted_messages, event_log, one_per_position

QUANTILE_ACCURACY = 10_000


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def _positions(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return one_per_position(accepted_messages(spark, data_dir, *extra))


def top_changed_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` orders with the most accepted topic positions (ties: smaller id)."""
    use_utc(spark)
    counts = _positions(spark, data_dir).groupBy("order_id").agg(F.count("*").alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("order_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("order_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "order_id", "messages")


def _lags(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _positions(spark, data_dir, "broker_time").filter(F.col("event_time").isNotNull())
    return rows.withColumn("lag", _seconds_between(F.col("broker_time"), F.col("event_time")))


def event_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery lag per broker hour: counts late by 10 minutes and ahead of time."""
    use_utc(spark)
    return _lags(spark, data_dir).groupBy(F.date_trunc("hour", "broker_time").alias("hour")).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("lag") > 600).alias("late_10m"),
        F.count_if(F.col("lag") < 0).alias("future"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("mean_lag_seconds"),
    )


def event_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery-lag percentiles per broker day."""
    use_utc(spark)
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = _lags(spark, data_dir).groupBy(F.to_date("broker_time").alias("day")).agg(
        F.count("*").alias("n"), q.alias("_q")
    )
    return agg.select("day", "n", *[F.col("_q")[i].cast("double").alias(a) for i, a in enumerate(("p50", "p95", "p99"))])


def approx_distinct_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders touched per event day among accepted events."""
    use_utc(spark)
    rows = accepted_messages(spark, data_dir).filter(F.col("event_time").isNotNull())
    return rows.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_distinct("order_id").cast("double").alias("orders_estimate")
    )


def approx_distinct_users_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per status among accepted events."""
    use_utc(spark)
    return accepted_messages(spark, data_dir).groupBy("status").agg(
        F.count_distinct("user_id").cast("double").alias("users_estimate")
    )


def amount_quantiles_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper percentiles of amount per status."""
    use_utc(spark)
    rows = _positions(spark, data_dir).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("status").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select("status", "n", *[F.col("_q")[i].cast("bigint").alias(a) for i, a in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_orders(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Orders carrying at least ``min_share`` of accepted topic positions.

    Per-order counts are partial aggregates, so the hottest order costs one
    row per map task; the total is a scalar subquery over the same counts.
    """
    use_utc(spark)
    counts = _positions(spark, data_dir).groupBy("order_id").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    share = (F.col("n") / total).cast("double")
    return counts.select("order_id", share.alias("share_estimate")).filter(F.col("share_estimate") >= min_share)


def fulfillment_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from first CREATED to first DELIVERED event per order (log and topic)."""
    use_utc(spark)
    cols = ("order_id", "status", "event_time")
    log = valid_events(event_log(spark, data_dir)).select(*cols)
    topic = accepted_messages(spark, data_dir).select(*cols)
    events = log.unionByName(topic).filter(F.col("event_time").isNotNull())
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "CREATED", F.col("event_time"))).alias("created_time"),
        F.min(F.when(F.col("status") == "DELIVERED", F.col("event_time"))).alias("delivered_time"),
    )
    seconds = F.expr("(unix_micros(delivered_time) - unix_micros(created_time)) div 1000000")
    return per_order.filter(F.col("created_time").isNotNull() & F.col("delivered_time").isNotNull()).select(
        "order_id", "created_time", "delivered_time", seconds.cast("bigint").alias("seconds")
    )


def fulfillment_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-to-delivery percentiles per creation day."""
    use_utc(spark)
    q = F.percentile_approx("seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = fulfillment_durations(spark, data_dir).groupBy(F.to_date("created_time").alias("day")).agg(
        F.count("*").alias("n"), q.alias("_q")
    )
    return agg.select("day", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
