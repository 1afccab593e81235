"""Reports checked against brute-force pandas versions and exact round trips on the odd tables."""

import collections

import pandas as pd
import pytest
from pyspark.sql import functions as F

from changefeed.functions.decode import decode_messages
from changefeed.plans import analytics, logs, metrics, state

WIRE = ["event_id", "op", "order_id", "user_id", "amount", "status", "event_time"]


def _log_pd(spark, d):
    return spark.read.parquet(f"{d}/orders_bronze.parquet").toPandas()


def _key(v):
    return "<null>" if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else str(v)


def test_retried_batches_brute_force(spark, odd_dir):
    log = _log_pd(spark, odd_dir)
    batches = {}
    for t, g in log.groupby("ingest_time", dropna=False):
        batches[t] = collections.Counter(tuple(_key(v) for v in row) for row in g[WIRE].itertuples(index=False))
    times = sorted(batches)
    want = sorted(
        (b, a, sum(batches[b].values()))
        for i, a in enumerate(times) for b in times[i + 1:] if batches[a] == batches[b]
    )
    got = sorted(
        (pd.Timestamp(r["retry_ingest_time"]), pd.Timestamp(r["original_ingest_time"]), r["rows"])
        for r in logs.log_retried_batches(spark, odd_dir).collect()
    )
    norm = lambda xs: [(pd.Timestamp(a).tz_localize(None) if pd.Timestamp(a).tzinfo else pd.Timestamp(a),
                        pd.Timestamp(b).tz_localize(None) if pd.Timestamp(b).tzinfo else pd.Timestamp(b), n) for a, b, n in xs]
    assert norm(got) == norm(want)
    assert len(want) > 0


def test_status_history_and_transitions_brute_force(spark, odd_dir):
    log = _log_pd(spark, odd_dir)
    log = log[log.event_id.notna() & log.order_id.notna() & log.op.notna()]
    log = log.drop_duplicates(subset=["order_id", "event_id", "event_time", "status"])
    hist, pairs = {}, collections.Counter()
    for oid, g in log.groupby("order_id"):
        # Rows tied on time and event id are ordered by status, null first.
        g = g.assign(_nt=g.event_time.isna(), _ns=g.status.notna(), _s=g.status.fillna(""))
        g = g.sort_values(["_nt", "event_time", "event_id", "_ns", "_s"], kind="stable")
        hist[int(oid)] = [None if pd.isna(s) else s for s in g.status]
        seq = g[g.op.isin(["c", "u"]) & g.event_time.notna()]
        sts = [None if pd.isna(s) else s for s in seq.status]
        for a, b in zip(sts, sts[1:]):
            pairs[(a, b)] += 1
    got = {r["order_id"]: list(r["statuses"]) for r in state.order_status_history(spark, odd_dir).collect()}
    assert got == hist
    trans = {(r["from_status"], r["to_status"]): r["transitions"] for r in state.status_transition_counts(spark, odd_dir).collect()}
    assert trans == dict(pairs)


def test_log_messages_round_trip(spark, odd_dir):
    messages = logs.replay_log_as_messages(spark, odd_dir)
    log = spark.read.parquet(f"{odd_dir}/orders_bronze.parquet").select(*WIRE)
    back = decode_messages(messages.withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.lit(0)), keep=()).select(*WIRE)
    assert messages.count() == log.count()
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    keys = messages.filter(F.col("key").isNull()).count()
    assert keys == log.filter(F.col("order_id").isNull()).count()


def test_top_orders_and_heavy_hitters(spark, sf001):
    top = analytics.top_changed_orders(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == 10
    assert all(a["messages"] >= b["messages"] for a, b in zip(top, top[1:]))
    hh = {r["order_id"]: r["share_estimate"] for r in analytics.heavy_hitter_orders(spark, sf001).collect()}
    assert top[0]["order_id"] in hh and all(v >= 0.01 for v in hh.values())


def test_quantiles_are_values_within_rank_error(spark, odd_dir):
    from changefeed.sources.tables import accepted_messages, one_per_position

    rows = one_per_position(accepted_messages(spark, odd_dir)).filter("amount IS NOT NULL").toPandas()
    for r in analytics.amount_quantiles_by_status(spark, odd_dir).collect():
        g = rows[rows.status.isna()] if r["status"] is None else rows[rows.status == r["status"]]
        values = sorted(g.amount.astype("int64"))
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_rebuild_writes_the_table_and_shows_its_first_rows(spark, odd_dir, capsys):
    log = spark.read.parquet(f"{odd_dir}/orders_bronze.parquet").where("op IN ('c', 'u')").collect()
    stored = spark.read.parquet(f"{odd_dir}/orders_current.parquet").collect()
    latest = {}
    for row in log:
        rank = (row["event_time"] is not None, row["event_time"] or 0, row["event_id"] or "")
        if row["order_id"] not in latest or rank > latest[row["order_id"]]:
            latest[row["order_id"]] = rank
    keys = {row["order_id"] for row in stored} - {None}
    want = collections.Counter()
    for row in stored:
        order = row["order_id"]
        want[order, latest[order][2] if order in keys & latest.keys() else row["last_event_id"] or ""] += 1
    want.update((order, rank[2]) for order, rank in latest.items() if order not in keys)
    rebuilt = state.rebuild_current_from_log(spark, odd_dir)
    got = collections.Counter((row["order_id"], row["last_event_id"] or "") for row in rebuilt.collect())
    assert got - want == want - got == collections.Counter()
    assert rebuilt.inputFiles() and "last_event_id" in capsys.readouterr().out


def test_empty_state_fails_the_check(spark, odd_dir, tmp_path):
    assert state.check_current_not_empty(spark, odd_dir).first()["passed"]
    spark.read.parquet(f"{odd_dir}/orders_current.parquet").limit(0).write.parquet(f"{tmp_path}/orders_current.parquet")
    with pytest.raises(ValueError, match="empty"):
        state.check_current_not_empty(spark, str(tmp_path))


def test_hourly_metrics_are_partitioned_by_day(spark, odd_dir):
    written = metrics.status_metrics_5m_hourly_stream(spark, odd_dir)
    assert written.count() and all("/window_day=" in path for path in written.inputFiles())
