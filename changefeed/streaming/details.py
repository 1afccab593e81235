"""Ingest into an event log that also keeps the members producers send beyond the wire schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from changefeed.functions.decode import decode_messages, order_items, shipping_details
from changefeed.operators.validate import valid_events
from changefeed.schemas import DETAIL_COLUMNS, LOG_COLUMNS, WIRE_SCHEMA
from changefeed.sources.sinks import append_log

#: The wire event with the texts that stand beside its own members.
_WITH_TEXTS = StructType([*WIRE_SCHEMA.fields, StructField("event_type", StringType()), StructField("trace_id", StringType())])


def detailed_events(messages: DataFrame) -> DataFrame:
    """The accepted events of a message stream with the columns of the log and ``DETAIL_COLUMNS``.

    The further members follow the rules of the wire members: whatever is absent
    or of the wrong kind is null, at every level.
    """
    events = valid_events(decode_messages(messages, keep=("value",), schema=_WITH_TEXTS))
    return events.select(
        "*",
        F.current_timestamp().alias("ingest_time"),
        order_items(F.col("value")).alias("items"),
        shipping_details(F.col("value")).alias("shipping"),
    ).select(*LOG_COLUMNS, *DETAIL_COLUMNS)


def start_detailed_log(messages: DataFrame, log_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the accepted events of every micro-batch, with their details, to the event log."""

    def append(batch: DataFrame, batch_id: int) -> None:
        append_log(batch, log_dir, batch_id, DETAIL_COLUMNS)

    return (
        detailed_events(messages).writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
