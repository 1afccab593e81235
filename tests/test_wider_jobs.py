"""The merge by parts, the join of two streams and the wider event log, against plain Python and the simpler jobs."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from changefeed.plans import lake
from changefeed.schemas import LOG_SCHEMA, RAW_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def messages(spark, bodies):
    """A topic made up for a test, with one message for each body."""
    rows = [(0, i, None, b if isinstance(b, str) else json.dumps(b), "orders_raw", START) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def payment(event_id, order, minutes, kind="PAYMENT_COMPLETED", **more):
    time = (START + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S")
    return {"event_id": event_id, "op": "u", "order_id": order, "event_time": time, "event_type": kind} | more


def shipment(event_id, order, minutes):
    return payment(event_id, order, minutes, "SHIPMENT_STARTED")


def pairs_of(df):
    minute = lambda t: None if t is None else int((t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() // 60)
    seconds = df.select("order_id", "payment_event_id", F.date_format("payment_time", "yyyy-MM-dd HH:mm"), "shipment_event_id",
                        F.date_format("shipment_time", "yyyy-MM-dd HH:mm"))
    read = lambda t: t and minute(dt.datetime.strptime(t, "%Y-%m-%d %H:%M"))
    return Counter((o, p, read(a), s, read(b)) for o, p, a, s, b in seconds.collect())


def test_wider_log_keeps_old_rows_and_reads_details_by_kind(spark, tmp_path):
    wire = '{"event_id":"e%d","op":"c","order_id":1,%s}'
    # Members of right and wrong kinds, made up for the test.
    details = {
        '"event_type":"A","trace_id":7,"items":[{"sku":"x","qty":2},{"qty":1,"sku":1.50},{"sku":"x","qty":2}]':
            ("A", "7", [("x", 2), ("1.50", 1), ("x", 2)], None),
        '"event_type":{"a":1},"items":[3,null,{},{"sku":["x"],"qty":"2"},{"sku":true,"qty":2.0}],"shipping":{}':
            (None, None, [None, None, (None, None), (None, None), ("true", None)], (None, None)),
        '"items":[],"shipping":{"carrier":"c","tracking_no":12,"more":{"carrier":"d"}}': (None, None, [], ("c", "12")),
        '"items":{"sku":"x"},"shipping":["c"]': (None, None, None, None),
        '"Items":[{"sku":"x"}],"meta":{"items":[]},"shipping":null': (None, None, None, None),
    }
    bodies = [wire % (i, text) for i, text in enumerate(details)]
    messages(spark, [*bodies, '{"event_type":"A"}', "[]"]).write.parquet(f"{tmp_path}/orders_raw.parquet")
    spark.createDataFrame([("old", "c", 1, "u", 1, "PAID", START, START)], LOG_SCHEMA).write.parquet(f"{tmp_path}/orders_bronze.parquet")
    got = {r["event_id"]: r for r in lake.evolve_log_schema(spark, str(tmp_path)).collect()}
    plain = lambda v: tuple(v) if isinstance(v, tuple) else [plain(x) for x in v] if isinstance(v, list) else v
    read = {k: tuple(plain(r[c]) for c in ("event_type", "trace_id", "items", "shipping")) for k, r in got.items()}
    assert read == {f"e{i}": want for i, want in enumerate(details.values())} | {"old": (None,) * 4}
