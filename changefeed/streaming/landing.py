"""The raw landing job: every message becomes a typed log row, unvalidated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from changefeed.schemas import LOG_COLUMNS
from changefeed.streaming.ingest import decoded_stream


def start_landing(messages: DataFrame, log_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append decoded messages to the log with no filter: bad bodies land as null rows."""
    return (
        decoded_stream(messages)
        .select(*LOG_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(log_dir)
    )
