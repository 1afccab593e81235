"""The time-guarded merge, the multi-batch fold and the unguarded rebuild on single orders."""

import datetime as dt

import pytest
from changefeed.operators.replay import  replay_trace
from changefeed.schemas import STATE_SCHEMA

CHANGE_SCHEMA = (
    "batch int, event_id string, op string, order_id bigint, user_id string, amount bigint, "
    "status string, event_time timestamp"
)
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# (case, events, merge result, rebuild result); None means no row survives.
CASES = [
    ("K1", "c@1#a", "a", "a"),
    ("K2", "c@1#a / u@2#b", "b", "b"),
    ("K3", "c@2#a / u@1#b", "a", "a"),
    ("K4", "c@1#a / d@2#b", None, "a"),
    ("K5", "c@2#a / d@1#b", "a", "a"),
    ("K6", "d@1#a", None, None),
    ("K7", "u@1#a", "a", "a"),
    ("K8", "c@1#a d@2#b", None, "a"),
    ("K9", "d@2#b / c@1#a", "a", "a"),
    ("K10", "u@1#b u@1#a", "b", "b"),
    ("K11", "u@1#b / u@1#a", "a", "b"),
    ("K12", "u@1#e9 u@1#e10", "e9", "e9"),
    ("K13", "c@-#a / u@5#b / d@6#c", "a", "b"),
    ("K14", "c@1#a / u@-#b", "a", "a"),
    ("K15", "c@-#b u@1#a", "a", "a"),
    ("K16", "c@1#a / D@2#b", "b", "a"),
    ("K17", "c@1#a / d@1#b", None, "a"),
    ("K18", "c@1#a / c@2#b", "b", "b"),
]


def parse(events, order_id=1):
    rows = []
    for b, batch in enumerate(events.split("/")):
        for tok in batch.split():
            op, rest = tok.split("@")
            t, eid = rest.split("#")
            when = None if t == "-" else BASE + dt.timedelta(minutes=int(t))
            rows.append((b, eid, op, order_id, "u", 10, "PAID", when))
    return rows


def survivors(df):
    return sorted(r["last_event_id"] for r in df.collect())


def test_trace_remembers_last_accepted_delete(spark):
    stamp = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    state = spark.createDataFrame([(1, "u", 1, "PAID", BASE, "a", stamp)], STATE_SCHEMA)
    rows = [(0, "d1", "d", 1, "u", 1, "X", BASE + dt.timedelta(minutes=2)),
            (1, "old", "u", 1, "u", 1, "Y", BASE + dt.timedelta(minutes=1))]
    trace = replay_trace(state, spark.createDataFrame(rows, CHANGE_SCHEMA), "batch").first()
    assert trace["result"]["deleted_batch"] == 0
    assert trace["result"]["deleted_time"].replace(tzinfo=dt.timezone.utc) == BASE + dt.timedelta(minutes=2)
    assert [r["last_event_id"] for r in trace["result"]["rows"]] == ["old"]
