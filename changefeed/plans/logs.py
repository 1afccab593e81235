"""Event-log replay messages, retried-batch detection and stream progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.functions.encode import event_message_json
from changefeed.schemas import WIRE_FIELDS
from changefeed.session import new_run_dir, use_utc
from changefeed.sources.tables import event_log, raw_messages, read_table

CONTENT = ("event_id", "op", "order_id", "user_id", "amount", "status", "event_time")


# DuckDB statement of the stream progress report, as a cross-check.
CONSUMER_LAG_BY_PARTITION_SQL = """
WITH q AS (SELECT DISTINCT query_name FROM stream_checkpoints),
     p AS (SELECT kafka_partition, max(kafka_offset) + 1 AS latest_offset FROM orders_raw GROUP BY kafka_partition),
     c AS (SELECT query_name, kafka_partition, max(end_offset) FILTER (WHERE committed) AS committed_offset,
                  count(DISTINCT batch_id) FILTER (WHERE NOT committed) AS uncommitted_batches
           FROM stream_checkpoints GROUP BY query_name, kafka_partition)
SELECT q.query_name, p.kafka_partition, c.committed_offset, p.latest_offset,
       p.latest_offset - coalesce(c.committed_offset, 0) AS lag, coalesce(c.uncommitted_batches, 0) AS uncommitted_batches
FROM q CROSS JOIN p LEFT JOIN c ON c.query_name = q.query_name AND c.kafka_partition = p.kafka_partition
"""

def encode_messages(log: DataFrame, key: str = "order_id") -> DataFrame:
    """Keyed JSON messages, one per log row; the key is the order id as text."""
    value = event_message_json(*[F.col(c) for c in WIRE_FIELDS])
    return log.select(F.col(key).cast("string").alias("key"), value.alias("value"))


def replay_log_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log back out as keyed JSON messages and return what was written."""
    use_utc(spark)
    out = f"{new_run_dir(spark, 'log-messages')}/messages"
    encode_messages(event_log(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def log_retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of log batches (ingest times) holding exactly the same rows.

    Batches are first matched on an order-independent fingerprint (row count
    and two sums of row hashes), then each candidate pair is verified exactly
    by comparing the multisets of rows, so hash collisions cannot report a
    false pair.
    """
    use_utc(spark)
    log = event_log(spark, data_dir)
    content = [F.col(c) for c in CONTENT]
    fp = log.groupBy("ingest_time").agg(
        F.count("*").alias("rows"),
        F.sum(F.xxhash64(*content).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*content).cast("decimal(38,0)")).alias("h2"),
    )
    a = fp.select(F.col("ingest_time").alias("original_ingest_time"), "rows", "h1", "h2")
    b = fp.select(F.col("ingest_time").alias("retry_ingest_time"), "rows", "h1", "h2")
    candidates = a.join(b, ["rows", "h1", "h2"]).filter(
        F.col("original_ingest_time") < F.col("retry_ingest_time")
    ).select("original_ingest_time", "retry_ingest_time", "rows")
    pairs = candidates.select("original_ingest_time", "retry_ingest_time")
    # Only batches in a candidate pair need the exact comparison, so the full
    # log is never grouped by content.
    in_pairs = pairs.select(F.col("original_ingest_time").alias("ingest_time")).union(
        pairs.select(F.col("retry_ingest_time").alias("ingest_time"))
    ).distinct()
    counted = (
        log.join(in_pairs, "ingest_time", "left_semi")
        .groupBy("ingest_time", *CONTENT)
        .agg(F.count("*").alias("n"))
    )

    def side(prefix: str, time_col: str) -> DataFrame:
        renamed = counted.select(
            F.col("ingest_time").alias(time_col), *[F.col(c).alias(f"{prefix}{c}") for c in (*CONTENT, "n")]
        )
        return pairs.join(renamed, time_col).select(
            F.col("original_ingest_time").alias(f"{prefix}original"),
            F.col("retry_ingest_time").alias(f"{prefix}retry"),
            *[f"{prefix}{c}" for c in (*CONTENT, "n")],
        )

    side_a, side_b = side("a_", "original_ingest_time"), side("b_", "retry_ingest_time")
    cond = [side_a["a_original"] == side_b["b_original"], side_a["a_retry"] == side_b["b_retry"]]
    cond += [side_a[f"a_{c}"].eqNullSafe(side_b[f"b_{c}"]) for c in (*CONTENT, "n")]
    unmatched = side_a.join(side_b, cond, "full_outer").filter(F.col("a_n").isNull() | F.col("b_n").isNull())
    bad = unmatched.select(
        F.coalesce("a_original", "b_original").alias("original_ingest_time"),
        F.coalesce("a_retry", "b_retry").alias("retry_ingest_time"),
    ).distinct()
    return candidates.join(bad, ["original_ingest_time", "retry_ingest_time"], "left_anti").select(
        "retry_ingest_time", "original_ingest_time", "rows"
    )


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stopped streaming query is behind the topic, per partition."""
    use_utc(spark)
    cps = read_table(spark, data_dir, "stream_checkpoints")
    latest = raw_messages(spark, data_dir).groupBy("kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("latest_offset")
    )
    progress = cps.groupBy("query_name", "kafka_partition").agg(
        F.max(F.when(F.col("committed"), F.col("end_offset"))).alias("committed_offset"),
        F.count_distinct(F.when(~F.col("committed"), F.col("batch_id"))).alias("uncommitted_batches"),
    )
    # One row per (query, partition): both sides are tiny (queries x topic partitions).
    queries = cps.select("query_name").distinct()
    grid = F.broadcast(queries).crossJoin(latest)
    return grid.join(progress, ["query_name", "kafka_partition"], "left").select(
        "query_name",
        "kafka_partition",
        "committed_offset",
        "latest_offset",
        (F.col("latest_offset") - F.coalesce(F.col("committed_offset"), F.lit(0))).alias("lag"),
        F.coalesce(F.col("uncommitted_batches"), F.lit(0)).cast("bigint").alias("uncommitted_batches"),
    )
