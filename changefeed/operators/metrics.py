"""Event-time window metrics, in batch and as the stream computes them.

``window_metrics`` is the aggregate itself and runs unchanged on a batch or a
streaming DataFrame.  ``watermarked_batches`` reproduces, in one batch plan,
what a watermarked append-mode stream emits when its input arrives in a given
sequence of micro-batches:

* ``M_b`` is the greatest event time seen in batches ``0..b``;
* a row of batch ``b >= 2`` is dropped as late when its window ends at or
  before ``M_(b-2) - delay`` (the late filter lags the watermark by a batch);
* a window is emitted once its end is at or before ``M_(n-1) - delay``.

Only the per-batch maxima (one row per batch) are ordered on one task; the
rows are joined with that table, which adaptive execution broadcasts once its
measured size is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRIC_COLUMNS = ("window_start", "window_end", "status", "order_count", "total_amount")

def window_metrics(
    df: DataFrame,
    time: str = "event_time",
    by: str = "status",
    size: str = "5 minutes",
    amount: str = "amount",
) -> DataFrame:
    """Rows and amount per tumbling window and group; empty windows give no row."""
    win = F.window(F.col(time), size)
    agg = (
        df.filter(F.col(time).isNotNull())
        .groupBy(win.alias("w"), F.col(by))
        .agg(F.count("*").alias("order_count"), F.sum(amount).alias("total_amount"))
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col(by),
        "order_count",
        "total_amount",
    )


def batch_watermarks(
    df: DataFrame, batch_col: str, time: str = "event_time", delay_seconds: int = 600, lag: int = 2
) -> DataFrame:
    """Per batch: its index, the late-drop threshold and the final emit threshold.

    Returns ``batch_col, batch_index, drop_before, emit_until`` where a row of
    the batch is late when its window_end <= ``drop_before`` (null: none) and
    a window is emitted when its end <= ``emit_until``.  The late filter lags by
    ``lag`` batches: two, or one if the query came to rest after every batch.
    """
    per_batch = df.groupBy(batch_col).agg(F.max(time).alias("_max"))
    order = Window.orderBy(batch_col)
    everything = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    running = per_batch.select(
        batch_col,
        (F.row_number().over(order) - 1).alias("batch_index"),
        F.max("_max").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_seen"),
        F.max("_max").over(everything).alias("_final"),
    )
    return running.select(
        batch_col,
        "batch_index",
        (F.lag("_seen", lag).over(order) - delay).alias("drop_before"),
        (F.col("_final") - delay).alias("emit_until"),
    )


def tag_late_rows(
    df: DataFrame,
    batch_col: str,
    time: str = "event_time",
    size: str = "5 minutes",
    delay_seconds: int = 600,
    lag: int = 2,
) -> DataFrame:
    """``df`` with ``window_start``, ``window_end``, ``drop_before``, ``emit_until`` and ``late``."""
    marks = batch_watermarks(df, batch_col, time, delay_seconds, lag)
    win = F.window(F.col(time), size)
    tagged = df.withColumn("_w", win).join(marks, batch_col)
    return tagged.select(
        "*",
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        F.coalesce(F.col("_w.end") <= F.col("drop_before"), F.lit(False)).alias("late"),
    ).drop("_w")


def watermarked_batches(
    df: DataFrame,
    batch_col: str,
    time: str = "event_time",
    by: str = "status",
    size: str = "5 minutes",
    delay_seconds: int = 600,
    amount: str = "amount",
) -> DataFrame:
    """Windows a watermarked append-mode stream emits for this batch sequence."""
    tagged = tag_late_rows(df, batch_col, time, size, delay_seconds)
    kept = tagged.filter(~F.col("late") & F.col(time).isNotNull())
    agg = kept.groupBy("window_start", "window_end", F.col(by)).agg(
        F.count("*").alias("order_count"),
        F.sum(amount).alias("total_amount"),
        F.max("emit_until").alias("_emit_until"),
    )
    return agg.filter(F.col("window_end") <= F.col("_emit_until")).select(*METRIC_COLUMNS)
