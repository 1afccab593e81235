"""Window metrics: the real watermarked stream against the batch statement of its rules."""

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from changefeed.operators.metrics import watermarked_batches, window_metrics
from changefeed.plans import metrics as metric_plans
from changefeed.schemas import RAW_SCHEMA

UTC = dt.timezone.utc


def _t(hhmmss):
    h, m, s = map(int, hhmmss.split(":"))
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=UTC)


def _messages(times, batch, start_offset):
    rows = []
    for i, t in enumerate(times):
        body = {"event_id": f"e{batch}-{i}", "op": "c", "order_id": i, "amount": 1, "status": "S",
                "event_time": t.strftime("%Y-%m-%dT%H:%M:%S")}
        rows.append((0, start_offset + i, None, json.dumps(body), "t", t))
    return rows


def _write_batch(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def run_batch_rule(spark, batches):
    rows = []
    for b, times in enumerate(batches):
        rows += [(b, t, "S", 1) for t in times]
    df = spark.createDataFrame(rows, "b int, event_time timestamp, status string, amount bigint")
    return {(r["window_start"].replace(tzinfo=UTC)): r["order_count"] for r in watermarked_batches(df, "b").collect()}


L_CASES = [
    ("L1", [["10:00:00", "10:15:00"]], {"10:00:00": 1}),
    ("L2", [["10:00:00", "10:14:59"]], {}),
    ("L3", [["10:00:00", "10:04:59", "10:05:00", "10:17:00"], ["10:01:00"], ["10:02:00", "10:06:00"], ["10:30:00"]],
     {"10:00:00": 3, "10:05:00": 2, "10:15:00": 1}),
]


def test_window_metrics_sum_nulls(spark):
    df = spark.createDataFrame(
        [(_t("10:00:00"), "S", None), (_t("10:01:00"), "S", None), (_t("10:02:00"), None, 3), (None, "S", 5)],
        "event_time timestamp, status string, amount bigint",
    )
    got = {r["status"]: (r["order_count"], r["total_amount"]) for r in window_metrics(df).collect()}
    assert got == {"S": (2, None), None: (1, 3)}


def test_hourly_late_rows_are_the_dropped_ones(spark, sf001):
    batch = metric_plans.status_metrics_5m_batch(spark, sf001)
    hourly = metric_plans.status_metrics_5m_hourly_stream(spark, sf001)
    late = metric_plans.late_dropped_events(spark, sf001)
    emitted = hourly.select(F.col("window_start").alias("ws"), F.col("status").alias("st"))

    def in_emitted(df):
        cond = (df["window_start"] == emitted["ws"]) & df["status"].eqNullSafe(emitted["st"])
        return df.join(emitted, cond, "left_semi")

    full = in_emitted(batch)
    dropped = in_emitted(late).count()
    assert full.agg(F.sum("order_count")).first()[0] - hourly.agg(F.sum("order_count")).first()[0] == dropped
