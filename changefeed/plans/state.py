"""State-table and event-log jobs: picks, rebuilds, replays, checks and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.operators.latest import latest_per_key
from changefeed.operators.merge import apply_changes, merge_outcomes, upsert
from changefeed.operators.replay import replay_changes
from changefeed.operators.sequence import with_next
from changefeed.operators.validate import upsert_events, valid_events
from changefeed.schemas import OPEN_STATUSES, STATE_COLUMNS
from changefeed.session import new_run_dir, use_utc
from changefeed.sources.tables import accepted_messages, event_log, one_per_position, state_table

PICK_COLUMNS = ("order_id", "event_id", "op", "user_id", "amount", "status", "event_time")
STATE_OUT = ("order_id", "user_id", "amount", "status", "event_time", "last_event_id")


# DuckDB statements of the state-table reports, as cross-checks.
CURRENT_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS orders, sum(amount) AS total_amount,
       min(event_time) AS oldest_event_time, max(event_time) AS newest_event_time
FROM orders_current WHERE order_id IS NOT NULL GROUP BY status
"""

CURRENT_KEY_CHECK_SQL = """
SELECT order_id, count(*) AS rows FROM orders_current GROUP BY order_id
HAVING order_id IS NULL OR count(*) > 1
"""

CHECK_CURRENT_NOT_EMPTY_SQL = """
SELECT count(*) AS row_count, count(*) > 0 AS passed FROM orders_current
"""

USER_ORDER_SUMMARY_SQL = """
SELECT user_id, count(*) AS orders, sum(amount) AS total_amount,
       count(*) FILTER (WHERE status = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled, max(event_time) AS last_event_time
FROM orders_current WHERE order_id IS NOT NULL GROUP BY user_id
"""

STUCK_ORDERS_SQL = """
SELECT order_id, status, event_time,
       epoch_us(TIMESTAMPTZ '2026-05-20 00:00:00+00' - event_time) / 3600000000.0 AS age_hours
FROM orders_current
WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND status IN ('CREATED', 'PAID', 'SHIPPING')
  AND event_time < TIMESTAMPTZ '2026-05-17 00:00:00+00'
"""

DUPLICATE_LOG_EVENTS_SQL = """
SELECT event_id, count(*) AS rows, count(DISTINCT ingest_time) AS ingest_batches,
       count(DISTINCT (op, order_id, user_id, amount, status, event_time)) = 1 AS same_content
FROM orders_bronze WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2
"""

STATE_FROM_LOG_SQL = """
SELECT order_id, user_id, amount, status, event_time, event_id AS last_event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY event_time DESC NULLS LAST, event_id DESC) AS rn
  FROM orders_bronze WHERE event_id IS NOT NULL AND order_id IS NOT NULL AND op IS NOT NULL)
WHERE rn = 1 AND op <> 'd'
"""

def _valid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(event_log(spark, data_dir))


def _as_state(picks: DataFrame) -> DataFrame:
    """Picks that survive a merge on empty state (op not exactly 'd')."""
    return picks.filter(~F.coalesce(F.col("op") == "d", F.lit(False))).select(
        "order_id", "user_id", "amount", "status", "event_time", F.col("event_id").alias("last_event_id")
    )


def latest_event_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's newest accepted event in the log."""
    use_utc(spark)
    return latest_per_key(_valid_log(spark, data_dir)).select(*PICK_COLUMNS)


def state_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete-aware state from the whole log taken as one batch on empty state."""
    use_utc(spark)
    return _as_state(latest_per_key(_valid_log(spark, data_dir)))


def state_as_of_time(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 5, 17, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Point-in-time state: the log's picks among events at or before ``as_of``."""
    use_utc(spark)
    upto = _valid_log(spark, data_dir).filter(
        F.col("event_time").isNotNull() & (F.col("event_time") <= F.lit(as_of))
    )
    return _as_state(latest_per_key(upto))


def _rebuilt_state(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    picks = latest_per_key(upsert_events(event_log(spark, data_dir)))
    return upsert(state_table(spark, data_dir), picks)


def _first_orders(rebuilt: DataFrame, n: int) -> DataFrame:
    return rebuilt.orderBy(F.col("order_id").asc_nulls_first()).limit(n)


def rebuild_current_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unguarded rebuild: upsert each order's latest create/update into the state table.

    Writes the rebuilt table to a new folder of the work folder, prints its
    first 20 rows in key order, and returns the written table.
    """
    rebuilt = _rebuilt_state(spark, data_dir)
    path = new_run_dir(spark, "rebuilt-state")
    rebuilt.write.parquet(path)
    written = spark.read.schema(rebuilt.schema).parquet(path)
    _first_orders(written, 20).show(20, truncate=False)
    return written


def rebuild_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rebuilt rows in key order, null keys first."""
    return _first_orders(_rebuilt_state(spark, data_dir), n)


def replay_log_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log replayed in its original micro-batches (one per ingest_time) on empty state."""
    use_utc(spark)
    log = _valid_log(spark, data_dir)
    return replay_changes(None, log, "ingest_time", stamp=F.col("ingest_time")).select(*STATE_COLUMNS)


def reconcile_current_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift between the stored state table and the replayed log."""
    use_utc(spark)
    compared = ("user_id", "amount", "status", "event_time", "last_event_id")
    cur = state_table(spark, data_dir).filter(F.col("order_id").isNotNull())
    log = replay_log_batches(spark, data_dir)
    c = cur.select("order_id", F.struct(*compared).alias("c"))
    r = log.select("order_id", F.struct(*compared).alias("r"))
    joined = c.join(r, "order_id", "full_outer")
    issue = (
        F.when(F.col("c").isNull(), "missing_in_current")
        .when(F.col("r").isNull(), "extra_in_current")
        .when(~F.col("c").eqNullSafe(F.col("r")), "different")
    )
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull()).select(
        "order_id",
        "issue",
        F.col("c.status").alias("current_status"),
        F.col("r.status").alias("log_status"),
        F.col("c.last_event_id").alias("current_event_id"),
        F.col("r.last_event_id").alias("log_event_id"),
    )


def live_status_totals(changes: DataFrame) -> DataFrame:
    """Merge valid changes as one batch on empty state; live orders and amount per status."""
    live = _as_state(latest_per_key(valid_events(changes)))
    return live.groupBy("status").agg(F.count("*").alias("live_orders"), F.sum("amount").alias("total_amount"))


def state_after_batches(changes: DataFrame, batch_col: str) -> DataFrame:
    """Valid changes merged batch by batch (``batch_col`` order) on empty state."""
    replayed = replay_changes(None, valid_events(changes), batch_col)
    return replayed.select(*STATE_OUT)


def live_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders and amount per status after merging the topic on empty state."""
    use_utc(spark)
    return live_status_totals(accepted_messages(spark, data_dir))


def current_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, amount and event-time range per status of the stored state."""
    use_utc(spark)
    cur = state_table(spark, data_dir).filter(F.col("order_id").isNotNull())
    return cur.groupBy("status").agg(
        F.count("*").alias("orders"),
        F.sum("amount").alias("total_amount"),
        F.min("event_time").alias("oldest_event_time"),
        F.max("event_time").alias("newest_event_time"),
    )


def current_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated order ids of the state table."""
    use_utc(spark)
    counts = state_table(spark, data_dir).groupBy("order_id").agg(F.count("*").alias("rows"))
    return counts.filter(F.col("order_id").isNull() | (F.col("rows") > 1))


def check_current_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the state table; raises ``ValueError`` when it is empty."""
    use_utc(spark)
    rows = state_table(spark, data_dir).count()
    if not rows:
        raise ValueError("state table is empty")
    return spark.range(1).select(F.lit(rows).cast("long").alias("row_count"), F.lit(True).alias("passed"))


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer totals over the stored state."""
    use_utc(spark)
    cur = state_table(spark, data_dir).filter(F.col("order_id").isNotNull())
    return cur.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("status") == "DELIVERED").alias("delivered"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        F.max("event_time").alias("last_event_time"),
    )


def stuck_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = dt.datetime(2026, 5, 20, tzinfo=dt.timezone.utc),
    threshold_hours: float = 72.0,
) -> DataFrame:
    """Open orders whose last change is older than the threshold."""
    use_utc(spark)
    as_of_col = F.lit(as_of)
    cutoff = F.lit(as_of - dt.timedelta(hours=threshold_hours))
    cur = state_table(spark, data_dir).filter(
        F.col("order_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("status").isin(list(OPEN_STATUSES))
        & (F.col("event_time") < cutoff)
    )
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("event_time"))) / F.lit(3_600_000_000)
    return cur.select("order_id", "status", "event_time", age.cast("double").alias("age_hours"))


def frozen_null_time_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with a null event time, and the topic changes they will ignore."""
    use_utc(spark)
    frozen = state_table(spark, data_dir).filter(F.col("order_id").isNotNull() & F.col("event_time").isNull())
    pending = (
        one_per_position(accepted_messages(spark, data_dir))
        .join(frozen.select("order_id").distinct(), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count("*").alias("pending_changes"))
    )
    return frozen.join(pending, "order_id", "left").select(
        "order_id", "status", "last_event_id", F.coalesce(F.col("pending_changes"), F.lit(0)).alias("pending_changes")
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's status timeline from the log, oldest first (null times last).

    Rows tied on event time and event id are ordered by status, null first.
    """
    use_utc(spark)
    # Copies count once, and a delete among them counts as one.
    rows = _valid_log(spark, data_dir).groupBy("order_id", "event_id", "event_time", "status").agg(
        F.max(F.col("op") == "d").alias("is_delete")
    )
    entry = F.struct(
        F.col("event_time").isNull().alias("no_time"), "event_time", "event_id", "status"
    )
    per_order = rows.groupBy("order_id").agg(
        F.array_sort(F.collect_list(entry)).alias("_h"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.max("is_delete").alias("deleted"),
    )
    return per_order.select(
        "order_id",
        F.transform("_h", lambda e: e["status"]).alias("statuses"),
        F.size("_h").cast("bigint").alias("events"),
        "first_event_time",
        "last_event_time",
        "deleted",
    )


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive status pairs per order timeline."""
    use_utc(spark)
    entry = ["event_time", "event_id", "status"]
    rows = upsert_events(_valid_log(spark, data_dir)).where(F.col("event_time").isNotNull())
    following = with_next(rows.select("order_id", *entry).distinct(), "order_id", entry)
    pairs = following.where(F.col("next").isNotNull()).select(
        "order_id", F.col("status").alias("from_status"), F.col("next.status").alias("to_status")
    )
    return pairs.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def duplicate_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids stored more than once in the log."""
    use_utc(spark)
    content = F.struct("op", "order_id", "user_id", "amount", "status", "event_time")
    log = event_log(spark, data_dir).filter(F.col("event_id").isNotNull())
    per_id = log.groupBy("event_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("ingest_time").alias("ingest_batches"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return per_id.filter(F.col("rows") >= 2).select(
        "event_id", "rows", "ingest_batches", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content")
    )


def merge_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the one-batch merge does with each order's chosen change, and why."""
    use_utc(spark)
    chosen = latest_per_key(accepted_messages(spark, data_dir))
    labelled = merge_outcomes(state_table(spark, data_dir), chosen)
    return labelled.filter(F.col("c").isNotNull()).select(
        F.col("c.order_id").alias("order_id"),
        F.col("c.event_id").alias("event_id"),
        F.col("c.op").alias("op"),
        F.col("c.event_time").alias("event_time"),
        F.col("s.last_event_id").alias("stored_event_id"),
        "outcome",
    )


def null_overwrite_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates of the one-batch merge that blank stored values."""
    use_utc(spark)
    chosen = latest_per_key(accepted_messages(spark, data_dir))
    updates = merge_outcomes(state_table(spark, data_dir), chosen).filter(F.col("outcome") == "update")
    checked = ("user_id", "amount", "status")
    flags = [
        F.when(F.col(f"s.{c}").isNotNull() & F.col(f"c.{c}").isNull(), F.lit(c)) for c in checked
    ]
    nulled = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        updates.select(F.col("c.order_id").alias("order_id"), F.col("c.event_id").alias("event_id"),
                       nulled.alias("nulled_columns"))
        .filter(F.size("nulled_columns") > 0)
    )


def one_batch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic merged as one batch into the stored state (no stream)."""
    use_utc(spark)
    chosen = latest_per_key(accepted_messages(spark, data_dir))
    return apply_changes(state_table(spark, data_dir), chosen)
