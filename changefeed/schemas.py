"""Fixed schemas and code lists of the order change feed.

Schemas are declared, never inferred: a message body is parsed against
``WIRE_SCHEMA`` and every unknown member is ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Members of a wire event, in wire order.
WIRE_FIELDS = ("event_id", "op", "order_id", "user_id", "amount", "status", "event_time")

# The wire event as parsed from a message body; event_time stays text until
# it is parsed by ``functions.decode.event_time_from_text``.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.StringType()),
    ]
)

# Members that producers send beyond the wire schema, as the event log keeps them.
DETAIL_COLUMNS = {
    "event_type": "string",
    "trace_id": "string",
    "items": "array<struct<sku:string,qty:bigint>>",
    "shipping": "struct<carrier:string,tracking_no:string>",
}

# Fields a message must carry to be accepted by the ingest job.
REQUIRED_FIELDS = ("event_id", "order_id", "op")

# Change operations: create, update, delete.  Any other op is an upsert.
KNOWN_OPS = ("c", "u", "d")
DELETE_OP = "d"
UPSERT_OPS = ("c", "u")

# Order statuses as producers send them.
KNOWN_STATUSES = ("CREATED", "PAID", "SHIPPING", "DELIVERED", "CANCELLED")
OPEN_STATUSES = ("CREATED", "PAID", "SHIPPING")

# Event log (bronze) columns.
LOG_COLUMNS = ("event_id", "op", "order_id", "user_id", "amount", "status", "event_time", "ingest_time")

# State table (current) columns.
STATE_COLUMNS = ("order_id", "user_id", "amount", "status", "event_time", "last_event_id", "updated_at")

# Payload columns a change writes into a state row.
STATE_PAYLOAD = ("user_id", "amount", "status", "event_time")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("last_event_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_amount", T.LongType()),
    ]
)

# A landed copy of the topic: one row per delivered message.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

FILE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("total_bytes", T.LongType()),
    ]
)
