"""The metrics job: watermarked five-minute status windows, appended once closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changefeed.functions.decode import decode_messages
from changefeed.operators.metrics import METRIC_COLUMNS, window_metrics
from changefeed.schemas import METRICS_SCHEMA


def stream_window_metrics(
    messages: DataFrame, delay: str = "10 minutes", size: str = "5 minutes"
) -> DataFrame:
    """Closed windows per status of a message stream (every message counts).

    Each window is emitted once, when the watermark (greatest event time seen
    minus ``delay``) reaches its end; later events for a closed window are
    dropped by Spark and reported as ``numRowsDroppedByWatermark``.
    """
    events = decode_messages(messages, keep=()).select("status", "amount", "event_time")
    return window_metrics(events.withWatermark("event_time", delay), size=size)


def start_metrics_sink(
    metrics: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append closed windows to a Parquet table partitioned by the day of window_start."""
    return (
        metrics.withColumn("window_day", F.to_date("window_start"))
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("window_day")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(table_dir)
    )


def read_metrics_table(spark, table_dir: str) -> DataFrame:
    """The appended windows (an empty table when no window has closed yet)."""
    schema = T.StructType([*METRICS_SCHEMA.fields, T.StructField("window_day", T.DateType())])
    return spark.read.schema(schema).parquet(table_dir).select(*METRIC_COLUMNS)
