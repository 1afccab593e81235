"""Learned and forecast views: cancellation risk of new orders, next-day hourly volume."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changefeed.operators.validate import valid_events
from changefeed.plans.metrics import status_metrics_5m_batch
from changefeed.session import discard, staged, use_utc
from changefeed.sources.tables import accepted_messages, event_log

TRAIN_BEFORE = dt.datetime(2026, 5, 20, tzinfo=dt.timezone.utc)
FEATURES = ("log_amount", "prior_orders", "prior_finished", "prior_cancelled", "prior_cancel_rate", "log_prior_orders")


def order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: creation time and amount, final status and label (1 cancelled, 0 delivered)."""
    cols = ("event_id", "op", "order_id", "user_id", "amount", "status", "event_time")
    events = (
        valid_events(event_log(spark, data_dir)).select(*cols)
        .unionByName(accepted_messages(spark, data_dir).select(*cols))
        .filter(F.col("order_id").isNotNull() & F.col("op").isin("c", "u") & F.col("event_time").isNotNull())
    )
    event = F.struct("user_id", "amount", "status", "event_time")
    earliest = F.max_by(event, F.struct(-F.unix_micros("event_time"), "event_id"))
    latest = F.max_by(event, F.struct("event_time", "event_id"))
    ends = events.groupBy("order_id").agg(earliest.alias("first"), latest.alias("last"))
    label = F.when(F.col("final_status") == "CANCELLED", 1.0).when(F.col("final_status") == "DELIVERED", 0.0)
    return ends.select(
        "order_id", "first.user_id", "first.amount", F.col("first.event_time").alias("created_time"),
        F.col("last.status").alias("final_status"), F.col("last.event_time").alias("final_time"),
    ).withColumn("label", label)


def creation_features(orders: DataFrame) -> DataFrame:
    """Facts known when each order is created: its amount and the
    customer's earlier orders, counting only outcomes reached before that moment."""
    created = orders.select(
        "user_id", F.col("created_time").alias("t"), F.lit(0).alias("kind"), "order_id",
        F.lit(0.0).alias("finished"), F.lit(0.0).alias("cancelled"),
    )
    finished = orders.filter(F.col("label").isNotNull()).select(
        "user_id", F.col("final_time").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(1.0).alias("finished"), F.col("label").alias("cancelled"),
    )
    # Finishes at the same instant as a creation are not yet known to it.
    w = Window.partitionBy("user_id").orderBy("t", F.col("kind").desc()).rowsBetween(Window.unboundedPreceding, -1)
    timeline = created.unionByName(finished).select(
        "order_id", "kind",
        F.coalesce(F.sum(1 - F.col("kind")).over(w), F.lit(0)).cast("double").alias("prior_orders"),
        F.coalesce(F.sum("finished").over(w), F.lit(0.0)).alias("prior_finished"),
        F.coalesce(F.sum("cancelled").over(w), F.lit(0.0)).alias("prior_cancelled"),
    ).filter(F.col("kind") == 0).drop("kind")
    return orders.join(timeline, "order_id").select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("amount"), F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
        ((F.col("prior_cancelled") + 0.5) / (F.col("prior_finished") + 2.0)).alias("prior_cancel_rate"),
        F.log1p("prior_orders").alias("log_prior_orders"),
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on finished orders created before the cut-off; score finished orders created after it.

    Orders and their features are stored, since every pass of the training reads them.
    """
    use_utc(spark)
    orders = staged(order_outcomes(spark, data_dir), "order-outcomes")
    data = staged(creation_features(orders).filter(F.col("label").isNotNull()), "order-features")
    discard(orders)
    cut = F.lit(TRAIN_BEFORE)
    train = data.filter(F.col("created_time") < cut)
    score = data.filter(F.col("created_time") >= cut)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("order_id", vector_to_array("probability")[1].alias("cancel_probability"))


def order_volume_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Next-day hourly order volume per status: the mean of that hour of day over the last ``days`` days.

    History is the five-minute metrics rolled up to hours.  Older days, in which
    only a few late events lie, would pull the mean down.  The forecast day
    is the one after the last day with at least a tenth of the busiest day's orders, and
    ``history_days`` is the number of days with orders that the mean covers.
    """
    use_utc(spark)
    hourly = status_metrics_5m_batch(spark, data_dir).groupBy(
        F.date_trunc("hour", "window_start").alias("hour"), "status"
    ).agg(F.sum("order_count").alias("orders"))
    hourly = staged(hourly.withColumn("day", F.to_date("hour")), "hourly-orders")
    # One row per day; an event whose time lies far ahead makes no day of its own.
    daily = hourly.groupBy("day").agg(F.sum("orders").alias("orders")).orderBy("day").collect()
    busy = [r["day"] for r in daily if 10 * r["orders"] >= max(d["orders"] for d in daily)][-days:]
    if not busy:
        busy = [dt.date(1970, 1, 1)]
    last_day, days = F.lit(busy[-1]), F.lit(len(busy))
    by_hour = hourly.where(F.col("day").isin(busy)).groupBy(F.hour("hour").alias("hour_of_day"), "status").agg(F.sum("orders").alias("_total"))
    next_day = F.to_timestamp(F.date_add(last_day, 1))
    return by_hour.select(
        (next_day + F.make_dt_interval(F.lit(0), F.col("hour_of_day"))).alias("forecast_hour"),
        "status",
        # An hour of day without orders on one of the days counts as zero there.
        (F.col("_total") / days).cast("double").alias("forecast_orders"),
        days.cast("bigint").alias("history_days"),
    )
