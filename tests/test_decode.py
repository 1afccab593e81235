"""Decoding and validation: fixed cases and a plain-Python decoder over every landed row."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from changefeed.functions.decode import decode_messages
from changefeed.operators.validate import invalid_events, valid_events

UTC = dt.timezone.utc
T10 = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)

CASES = [
    ('{"event_id":"a","op":"c","order_id":1,"amount":5,"event_time":"2024-01-01T10:00:00","extra":1}', True, set()),
    ('{"op":"c","order_id":1,"amount":5,"event_time":"2024-01-01T10:00:00"}', False, {"event_id"}),
    ('{"event_id":"a","op":null,"order_id":1,"amount":5,"event_time":"2024-01-01T10:00:00"}', False, {"op"}),
    ('{"event_id":"a","op":"c","order_id":"1","amount":5,"event_time":"2024-01-01T10:00:00"}', False, {"order_id"}),
    ('{"event_id":"a","op":"c","order_id":1,"amount":2.5,"event_time":"2024-01-01T10:00:00"}', True, {"amount"}),
    ('{"event_id":"a","op":"c","order_id":1,"amount":5,"event_time":"soon"}', True, {"event_time"}),
    ('{"event_id":7,"op":"","order_id":1,"amount":-5,"event_time":"2024-01-01"}', True, set()),
    ('{"event_id":"a","op":"c","order_id":1', False, "all"),
    ("not json", False, "all"),
    ('[{"event_id":"a","op":"c","order_id":1}]', False, "all"),
    ("{}", False, "all"),
    ("", False, "all"),
    (None, False, "all"),
]
CHECKED = ("event_id", "op", "order_id", "amount", "event_time")


def _decode_one(spark, value):
    df = spark.createDataFrame([(0, 0, value)], "kafka_partition int, kafka_offset bigint, value string")
    return decode_messages(df)


@pytest.mark.parametrize("value,valid,nulls", CASES)
def test_decode_cases(spark, value, valid, nulls):
    decoded = _decode_one(spark, value)
    row = decoded.first()
    expect = set(CHECKED) if nulls == "all" else nulls
    assert {c for c in CHECKED if row[c] is None} == expect
    assert valid_events(decoded).count() == (1 if valid else 0)
    assert invalid_events(decoded).count() == (0 if valid else 1)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T10:00:00", T10),
        ("2024-01-01 10:00:00", T10),
        ("2024-01-01T10:00", T10),
        ("  2024-01-01T10:00:00  ", T10),
        ("2024-01-01T19:00:00+09:00", T10),
        ("2024-01-01T04:30:00-05:30", T10),
        ("2024-01-01T10:00:00Z", T10),
        ("2024-01-01T10:00Z", T10),
        ("2024-01-01T10:00:00.250", T10 + dt.timedelta(milliseconds=250)),
        ("2024-01-01", dt.datetime(2024, 1, 1, tzinfo=UTC)),
        ("2024/01/01 10:00:00", None),
        ("01.01.2024 10:00", None),
        ("N/A", None),
        ("", None),
        ("2024", None),
        ("2024-01", None),
        ("2024-1-1", None),
        ("2024-01-01T10", None),
        ("2024-01-01T25:00:00", None),
        ("2024-02-30", None),
        ("2024-01-01T10:00:00 +09:00", None),
    ],
)
def test_event_time_text(spark, text, expected):
    row = _decode_one(spark, json.dumps({"event_time": text})).first()
    got = row["event_time"]
    if expected is None:
        assert got is None
    else:
        assert got is not None and got.replace(tzinfo=UTC) == expected


def test_decode_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = _decode_one(spark, '{"event_time":"2024-01-01T10:00:00"}')
        micros = df.select(F.unix_micros("event_time").alias("u")).first()["u"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(T10.timestamp() * 1_000_000)


_TIME = re.compile(r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\s*$")


def _py_time(text):
    m = _TIME.match(text) if isinstance(text, str) else None
    if not m:
        return None
    date, hm, sec, zone = m.groups()
    sec = sec or ":00"
    whole, _, frac = sec[1:].partition(".")
    try:
        base = dt.datetime.fromisoformat(f"{date}T{hm or '00:00'}:{whole}")
    except ValueError:
        return None
    base += dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base.replace(tzinfo=UTC)


def _py_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return v if isinstance(v, str) else None


def _py_decode(value):
    """Plain-Python statement of the decoding rules, for comparison."""
    try:
        obj = json.loads(value) if value else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 7
    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 else None
    t = obj.get("event_time")
    return (
        _py_text(obj.get("event_id")), _py_text(obj.get("op")), integer(obj.get("order_id")),
        _py_text(obj.get("user_id")), integer(obj.get("amount")), _py_text(obj.get("status")),
        _py_time(t) if isinstance(t, str) else None,
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decode_matches_python_rules(spark, data_root, folder):
    raw = spark.read.parquet(f"{data_root}/{folder}/orders_raw.parquet")
    rows = decode_messages(raw, keep=("value",)).collect()
    bad = []
    for r in rows:
        got = tuple(r[c] for c in ("event_id", "op", "order_id", "user_id", "amount", "status", "event_time"))
        got = got[:6] + ((got[6].replace(tzinfo=UTC) if got[6] is not None else None),)
        if got != _py_decode(r["value"]):
            bad.append((r["value"], got, _py_decode(r["value"])))
    assert not bad, bad[:3]


@pytest.mark.parametrize(
    "body",
    [
        "{'event_id':'e1'}",
        '{"event_id":"e1","amount":NaN}',
        '{"event_id":"e1"} tail',
        '{"event_id":"e1"}{"event_id":"e2"}',
        '{"event_id":"e1"},{"event_id":"e2"}',
    ],
)
def test_bodies_that_are_not_one_json_object_give_nulls(spark, body):
    row = decode_messages(spark.createDataFrame([(body,)], "value string"), keep=()).first()
    assert set(row) == {None}


def test_kinds_are_strict_and_literals_exact(spark):
    # Bodies made up for the test.
    bodies = [
        '{"event_id":{"a":1},"op":[1],"user_id":1.50,"status":true}',
        '{"event_id":"{\\"a\\":1}","op":"[","user_id":"1.50","status":-0}',
        '{"event_id":1e5,"x":{"op":7.0},"op":0,"user_id":"a \\" 1.0","status":12345678901234567890.10}',
        '{"event_id":"e"},{"_end":true}] rubbish',
        '{"event_id":"e","list":[{"_end":true}]}',
        '{"event_id":"e"} {}',
    ]
    rows = spark.createDataFrame([(b,) for b in bodies], "value string")
    got = [tuple(r) for r in decode_messages(rows, keep=()).select("event_id", "op", "user_id", "status").collect()]
    assert got == [
        (None, None, "1.50", "true"),
        ('{"a":1}', "[", "1.50", "-0"),
        ("1e5", "0", 'a " 1.0', "12345678901234567890.10"),
        (None, None, None, None),
        ("e", None, None, None),
        (None, None, None, None),
    ]
