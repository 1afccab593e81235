"""Jobs that load, check, repair and describe the lake tables: their totals against each other and against plain Python."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changefeed.operators.validate import valid_events
from changefeed.plans import history, lake, metrics, repair, replay, state
from changefeed.schemas import LOG_SCHEMA, WIRE_FIELDS

UTC = dt.timezone.utc


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def log_table(spark, folder, rows):
    """An event log made up for a test: event_id, op, order_id, status, minutes; everything else is equal."""
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    full = [
        (e, op, o, "u", 1, s, None if m is None else start + dt.timedelta(minutes=m), start) for e, op, o, s, m in rows
    ]
    spark.createDataFrame(full, LOG_SCHEMA).write.parquet(f"{folder}/orders_bronze.parquet")
    return str(folder)


def test_second_load_reads_nothing_twice(spark, odd_dir, tmp_path):
    topic = f"{odd_dir}/orders_raw.parquet"
    current = spark.read.parquet(f"{odd_dir}/orders_current.parquet")
    tables = [f"second_load.{t}" for t in ("orders_bronze", "orders_current", "orders_status_metrics_5m")]
    lake.load_topic(spark, topic, "second_load", str(tmp_path), current, None)
    first = [sorted(map(str, spark.table(t).collect())) for t in tables]
    lake.load_topic(spark, topic, "second_load", str(tmp_path), current, None)
    assert [sorted(map(str, spark.table(t).collect())) for t in tables] == first and all(first)


def test_checks_match_plain_python(spark, odd_dir):
    got = {(r[0], r[1]): (r[2], r[3]) for r in lake.check_lake_tables(spark, odd_dir).collect()}
    log = spark.read.parquet(f"{odd_dir}/orders_bronze.parquet").collect()
    cur = spark.read.parquet(f"{odd_dir}/orders_current.parquet").collect()
    keys = Counter(r["order_id"] for r in cur)
    known = {"CREATED", "PAID", "SHIPPING", "DELIVERED", "CANCELLED"}
    late = lambda rows, now: sum(r["event_time"] is None or r["event_time"] > r[now] for r in rows)
    assert got == {
        ("orders_bronze", "required"): (len(log), sum(None in (r["event_id"], r["order_id"], r["op"]) for r in log)),
        ("orders_bronze", "known_op"): (len(log), sum(r["op"] not in ("c", "u", "d") for r in log)),
        ("orders_bronze", "known_status"): (len(log), sum(r["status"] not in known for r in log)),
        ("orders_bronze", "event_time"): (len(log), late(log, "ingest_time")),
        ("orders_current", "unique_key"): (len(cur), sum(r["order_id"] is None or keys[r["order_id"]] > 1 for r in cur)),
        ("orders_current", "known_status"): (len(cur), sum(r["status"] not in known for r in cur)),
        ("orders_current", "event_time"): (len(cur), late(cur, "updated_at")),
    }


def test_repaired_log_has_every_event_once(spark, odd_dir):
    repaired = repair.repair_event_log(spark, odd_dir)
    log = valid_events(spark.read.parquet(f"{odd_dir}/orders_bronze.parquet"))
    first = {}
    for r in log.collect():
        key = tuple(r[c] for c in WIRE_FIELDS)
        first[key] = min(first.get(key, r["ingest_time"]), r["ingest_time"])
    rows = repaired.collect()
    assert len(rows) == len(first) and {tuple(r[c] for c in WIRE_FIELDS): r["ingest_time"] for r in rows} == first


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_corrections_bring_back_what_came_late(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    fixed = repair.repair_late_metrics(spark, path)
    late = metrics.late_dropped_events(spark, path).count()
    assert (fixed.agg(F.sum(F.col("order_count") - F.col("stored_count"))).first()[0] or 0) == late


def test_versions_valid_at_a_time_are_the_state_then(spark, sf0001):
    versions = history.order_versions(spark, sf0001)
    t = dt.datetime(2026, 5, 17, tzinfo=UTC)
    valid = versions.where((F.col("valid_from") <= F.lit(t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(t))))
    then = state.state_as_of_time(spark, sf0001, t)
    assert same_rows(valid.select("order_id", "event_id"), then.select("order_id", "last_event_id")) and not valid.isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_daily_growth_adds_up(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    days = history.state_growth_by_day(spark, path).orderBy("day").collect()
    outcomes = {r["outcome"]: r["changes"] for r in replay.merge_outcome_counts(spark, path).collect()}
    live = spark.read.parquet(f"{path}/orders_current.parquet").where("order_id IS NOT NULL").count()
    for r in days:
        live += r["inserts"] - r["deletes"]
        assert r["live_orders"] == live
    assert live == replay.ingest_hourly_replay(spark, path).where("order_id IS NOT NULL").count()
    assert (sum(r["inserts"] for r in days), sum(r["deletes"] for r in days)) == (outcomes["insert"], outcomes["delete"])


def test_status_sequences(spark, tmp_path):
    rows = [("a", "c", 1, "CREATED", 0), ("a", "d", 1, "CREATED", 0), ("b", "u", 1, "PAID", 3000), ("c", "u", 1, None, 3000),
            ("e", "u", 1, "PAID", 9000), ("x", "c", 2, "PAID", 5), ("x", "c", 2, "PAID", 5), ("y", "D", 2, "PAID", 6),
            ("z", "u", 2, "PAID", None)]
    folder = log_table(spark, tmp_path, rows)
    pairs = {tuple(r) for r in state.status_transition_counts(spark, folder).collect()}
    assert pairs == {("CREATED", "PAID", 1, 1), ("PAID", None, 1, 1), (None, "PAID", 1, 1)}
    lines = {r["order_id"]: (r["statuses"], r["events"], r["deleted"]) for r in state.order_status_history(spark, folder).collect()}
    assert lines == {1: (["CREATED", "PAID", None, "PAID"], 4, True), 2: (["PAID"] * 3, 3, False)}
