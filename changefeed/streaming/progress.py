"""A monitoring table of running streams: what each query read and kept in every micro-batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

PROGRESS_SCHEMA = (
    "query_name string, first_time timestamp, batch_id bigint, input_rows bigint, kept_rows bigint, "
    "newest_event_time timestamp, seconds double"
)


def start_observed(
    events: DataFrame, name: str, keep: Column, arrival: str, checkpoint: str, sink: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the events for which ``keep`` holds to ``sink``, and count them while they pass.

    ``arrival`` is the time at which messages arrived; a batch is known by its earliest one.
    """
    kept = F.coalesce(keep, F.lit(False))
    observed = events.observe(
        "progress",
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.max(F.when(kept, F.col("event_time"))).alias("newest_event_time"),
        F.min(arrival).alias("first_time"),
    )
    return (
        observed.where(kept).writeStream.queryName(name).format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(sink)
    )


class ProgressTable(StreamingQueryListener):
    """Collects the progress of the session's observed queries, one entry per micro-batch that read anything."""

    def __init__(self) -> None:
        self.rows: dict[tuple[str, int], tuple] = {}
        self.ended: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        seen = progress.observedMetrics.get("progress")
        if seen is not None and seen["input_rows"]:
            self.rows[progress.name, progress.batchId] = (
                progress.name, seen["first_time"], progress.batchId, seen["input_rows"], seen["kept_rows"],
                seen["newest_event_time"], progress.batchDuration / 1000,
            )

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.add(str(event.runId))

    def write(self, spark: SparkSession, path: str) -> DataFrame:
        """Append what was collected to the table at ``path``, and start afresh."""
        rows, self.rows = list(self.rows.values()), {}
        spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        return spark.read.schema(PROGRESS_SCHEMA).parquet(path)
