"""How orders, the state table and the event log develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.operators.replay import replay_trace
from changefeed.operators.sequence import with_next
from changefeed.operators.validate import valid_events
from changefeed.plans.replay import replayed_log
from changefeed.schemas import DELETE_OP
from changefeed.session import new_run_dir, use_utc
from changefeed.sources.tables import accepted_messages, event_log, raw_messages, state_table

# DuckDB statements of two of the reports, as cross-checks.
MERGE_LATENCY_BY_BATCH_SQL = """
WITH b AS (
  SELECT ingest_time, count(*) AS events, min(event_time) AS oldest, max(event_time) AS newest
  FROM orders_bronze WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND op IS NOT NULL GROUP BY ingest_time),
w AS (SELECT *, max(newest) OVER (ORDER BY ingest_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM b)
SELECT ingest_time, events, oldest AS oldest_event_time, newest AS newest_event_time,
       epoch_us(newest - oldest) / 1000000.0 AS spread_seconds,
       CASE WHEN seen IS NOT NULL AND oldest IS NOT NULL
            THEN greatest(epoch_us(seen - oldest) / 1000000.0, 0) END AS behind_seconds
FROM w
"""

ORDER_VERSIONS_SQL = """
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, event_time ORDER BY event_id DESC, op DESC,
         user_id DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST) AS n FROM orders_bronze
  WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND op IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT *, lead(event_time) OVER (PARTITION BY order_id ORDER BY event_time) AS valid_to FROM e WHERE n = 1)
SELECT order_id, event_time AS valid_from, valid_to, event_id, user_id, amount, status FROM v WHERE op <> 'd'
"""


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state that an order had, with the time from which and up to which it was valid.

    Written as a table, to which other data can be joined by order and time.
    """
    use_utc(spark)
    values = ("event_id", "op", "user_id", "amount", "status")
    events = valid_events(event_log(spark, data_dir)).where(F.col("event_time").isNotNull())
    counted = (
        events.groupBy("order_id", "event_time").agg(F.max(F.struct(*values)).alias("v")).select("order_id", "event_time", "v.*")
    )
    versions = with_next(counted, "order_id", ["event_time"]).where(F.col("op") != DELETE_OP)
    path = new_run_dir(spark, "order-versions")
    versions.select(
        "order_id", F.col("event_time").alias("valid_from"), F.col("next.event_time").alias("valid_to"),
        "event_id", "user_id", "amount", "status",
    ).write.parquet(path)
    return spark.read.parquet(path)


def state_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders after each day of the hourly replay, with the day's inserts and deletes."""
    log = replayed_log(spark, data_dir)
    state = state_table(spark, data_dir)
    steps = replay_trace(state, log, "batch_hour", steps=True).select(F.inline("result.steps"))
    changed = steps.groupBy(F.to_date("batch").alias("day")).agg(
        F.sum("inserts").alias("inserts"), F.sum("deletes").alias("deletes")
    )
    at_start = state.where(F.col("order_id").isNotNull()).agg(F.count("*")).scalar()
    days = raw_messages(spark, data_dir).select(F.to_date("broker_time").alias("day")).distinct()
    # One row per day is put in order.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = days.join(changed, "day", "left").fillna(0, ["inserts", "deletes"])
    grown = daily.withColumn("growth", F.sum(F.col("inserts") - F.col("deletes")).over(so_far))
    return grown.select("day", (at_start + F.col("growth")).alias("live_orders"), "inserts", "deletes")


def merge_latency_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the event log, the spread of its event times and how far they reach back behind earlier ones."""
    use_utc(spark)
    batches = valid_events(event_log(spark, data_dir)).groupBy("ingest_time").agg(
        F.count("*").alias("events"),
        F.min("event_time").alias("oldest_event_time"),
        F.max("event_time").alias("newest_event_time"),
    )
    # One row per micro-batch is put in order.
    earlier = Window.orderBy("ingest_time").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.unix_micros(F.max("newest_event_time").over(earlier))
    oldest, newest = F.unix_micros("oldest_event_time"), F.unix_micros("newest_event_time")
    behind = (seen - oldest) / 1_000_000
    return batches.select(
        "*",
        ((newest - oldest) / 1_000_000).alias("spread_seconds"),
        F.when(behind.isNotNull(), F.greatest(behind, F.lit(0.0))).alias("behind_seconds"),
    )


def order_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the orders created each day, how many were ever paid, shipped, delivered, cancelled or deleted."""
    use_utc(spark)
    columns = ("order_id", "op", "status", "event_time")
    events = (
        valid_events(event_log(spark, data_dir)).select(*columns)
        .unionByName(accepted_messages(spark, data_dir).select(*columns))
        .where(F.col("event_time").isNotNull())
    )
    deleted = F.col("op") == DELETE_OP
    steps = {"paid": "PAID", "shipped": "SHIPPING", "delivered": "DELIVERED", "cancelled": "CANCELLED"}
    orders = events.groupBy("order_id").agg(
        F.min(F.when((F.col("status") == "CREATED") & ~deleted, F.col("event_time"))).alias("created_time"),
        *(F.max(F.coalesce((F.col("status") == s) & ~deleted, F.lit(False))).alias(name) for name, s in steps.items()),
        F.max(deleted).alias("deleted"),
    )
    created = orders.where(F.col("created_time").isNotNull()).groupBy(F.to_date("created_time").alias("day"))
    return created.agg(F.count("*").alias("created"), *(F.count_if(name).alias(name) for name in (*steps, "deleted")))
