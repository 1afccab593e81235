"""The ingest job: decode, validate, log, merge and dead-letter order messages.

Two streaming queries read the same message stream, each under its own
checkpoint:

* the main query hands every micro-batch of valid events to
  :class:`IngestBatch`, which appends the batch to the event log and then
  merges each order's latest change into the state table;
* the dead-letter query writes every rejected message as a JSON record.

A batch retried after a failure replaces its own log rows, and its merge
leaves state rows that hold its changes as they are.  The job waits for both queries and raises if either fails.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changefeed.functions.decode import decode_messages
from changefeed.functions.encode import dead_letter_json
from changefeed.operators.latest import latest_per_key
from changefeed.operators.validate import invalid_events, valid_events
from changefeed.schemas import LOG_COLUMNS, STATE_SCHEMA, WIRE_FIELDS
from changefeed.sources.sinks import append_log, folder_has_files, has_batch, start_log
from changefeed.sources.state import PARTS, create_state, merge_into_state


@dataclass
class BatchTiming:
    """Wall-clock seconds and sizes of one processed micro-batch."""

    batch_id: int
    valid_rows: int
    changes: int
    bronze_append_sec: float
    merge_sec: float
    total_sec: float


@dataclass
class IngestBatch:
    """``foreachBatch`` handler: append to the log, then merge into state.

    ``timings`` collects one :class:`BatchTiming` per non-empty batch; empty
    batches write nothing and report nothing.
    """

    log_dir: str
    state_dir: str
    parts: int = PARTS
    timings: list[BatchTiming] = field(default_factory=list)
    count_changes: bool = False

    def __call__(self, batch: DataFrame, batch_id: int, rows_hint: int | None = None) -> None:
        """Process one batch; ``rows_hint`` (a known row count) skips the emptiness probe."""
        start = time.perf_counter()
        if rows_hint == 0 or (rows_hint is None and batch.isEmpty()):
            return
        batch = batch.persist()
        try:
            repeated = has_batch(batch.sparkSession, self.log_dir, batch_id)
            t0 = time.perf_counter()
            append_log(batch, self.log_dir, batch_id)
            t1 = time.perf_counter()
            t2 = time.perf_counter()
            merge_into_state(latest_per_key(batch.select(*WIRE_FIELDS)), self.state_dir, self.parts, repeated)
            t3 = time.perf_counter()
            if self.count_changes:
                sizes = batch.agg(F.count("*").alias("n"), F.count_distinct("order_id").alias("k")).first()
                valid_rows, changes = int(sizes["n"]), int(sizes["k"])
            else:
                valid_rows, changes = -1, -1
            self.timings.append(
                BatchTiming(batch_id, valid_rows, changes, t1 - t0, t3 - t2, time.perf_counter() - start)
            )
        finally:
            batch.unpersist()


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Typed events of a message stream, stamped with the batch's processing time."""
    return decode_messages(messages, keep=()).withColumn("ingest_time", F.current_timestamp())


@dataclass
class IngestPaths:
    """Folders of one ingest deployment (all on shared storage)."""

    log_dir: str
    state_dir: str
    dlq_dir: str
    checkpoint_dir: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        return cls(f"{root}/orders_bronze", f"{root}/orders_current", f"{root}/orders_dlq", f"{root}/checkpoints")


def refuse_fresh_checkpoint(spark: SparkSession, checkpoint: str, *targets: str) -> None:
    """Batch ids restart at 0 with a new checkpoint, which would overwrite old output."""
    if folder_has_files(spark, checkpoint):
        return
    for target in targets:
        if folder_has_files(spark, target):
            raise RuntimeError(f"{target} already holds output but {checkpoint} has no progress; resume it instead")


def dead_letters(events: DataFrame) -> DataFrame:
    """The rejected events as JSON records (``value``)."""
    return invalid_events(events).select(dead_letter_json(*WIRE_FIELDS, "ingest_time").alias("value"))


def start_dead_letters(events: DataFrame, sink_dir: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write rejected messages as JSON text under their own checkpoint."""
    return (
        dead_letters(events).writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(sink_dir)
    )


def run_ingest(
    spark: SparkSession,
    messages: DataFrame,
    paths: IngestPaths,
    initial_state: DataFrame | None,
    trigger: dict | None = None,
    initial_log: DataFrame | None = None,
) -> IngestBatch:
    """Run both ingest queries until the trigger finishes (``availableNow`` by default).

    The first run starts the state table with ``initial_state`` and the event log
    with ``initial_log``; later ones continue with what is stored.  Raises if either query fails, so a broken
    dead-letter sink stops the job.
    """
    trigger = trigger or {"availableNow": True}
    refuse_fresh_checkpoint(spark, f"{paths.checkpoint_dir}/ingest", paths.log_dir, paths.state_dir)
    events = decoded_stream(messages)
    if not folder_has_files(spark, f"{paths.checkpoint_dir}/ingest"):
        create_state(spark.createDataFrame([], STATE_SCHEMA) if initial_state is None else initial_state, paths.state_dir)
        if initial_log is not None:
            start_log(initial_log, paths.log_dir)
    handler = IngestBatch(paths.log_dir, paths.state_dir)
    main = (
        valid_events(events)
        .select(*LOG_COLUMNS)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{paths.checkpoint_dir}/ingest")
        .trigger(**trigger)
        .start()
    )
    dlq = start_dead_letters(events, paths.dlq_dir, f"{paths.checkpoint_dir}/dlq", trigger)
    wait_all(main, dlq)
    return handler


def wait_all(*queries: StreamingQuery) -> None:
    """Wait for every query; stop the others and raise when one fails."""
    try:
        while any(q.isActive for q in queries) and all(q.exception() is None for q in queries):
            next(q for q in queries if q.isActive).awaitTermination(1)
    finally:
        failed = [q.exception() for q in queries if q.exception() is not None]
        for q in queries:
            if q.isActive:
                q.stop()
    if failed:
        raise RuntimeError(f"streaming query failed: {failed[0]}")
