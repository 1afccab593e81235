"""Resume a stopped query from its saved per-partition progress.

Saved progress has one row per micro-batch and topic partition: ``query_name``,
``batch_id``, ``kafka_partition``, ``start_offset``, ``end_offset`` (exclusive)
and ``committed``, which is false for a batch that was planned but not finished.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Offsets of one block, by which saved ranges are found.
OFFSETS = 4096


def resume_offsets(checkpoints: DataFrame, query_name: str, partitions: DataFrame) -> DataFrame:
    """Per topic partition: the offset a restarted query continues from.

    That is the greatest end offset of the query's committed batches; a
    partition with none starts at 0.  Uncommitted batches are run again.
    ``partitions`` lists the topic's partitions (``kafka_partition``).
    """
    committed = (
        checkpoints.filter((F.col("query_name") == query_name) & F.col("committed"))
        .groupBy("kafka_partition")
        .agg(F.max("end_offset").alias("resume_offset"))
    )
    return partitions.select("kafka_partition").distinct().join(committed, "kafka_partition", "left").select(
        "kafka_partition", F.coalesce(F.col("resume_offset"), F.lit(0)).cast("bigint").alias("resume_offset")
    )


def starting_offsets_json(topic: str, offsets: list[tuple[int, int]]) -> str:
    """``startingOffsets`` option text for a broker source: {topic: {partition: offset}}."""
    return json.dumps({topic: {str(p): int(o) for p, o in offsets}})


def messages_from(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages at or after their partition's resume offset, each position once."""
    joined = messages.join(offsets, "kafka_partition").filter(F.col("kafka_offset") >= F.col("resume_offset"))
    return joined.drop("resume_offset").dropDuplicates(["kafka_partition", "kafka_offset"])


def saved_messages(messages: DataFrame, checkpoints: DataFrame, query_name: str) -> DataFrame:
    """The messages of a query's committed batches, with their ``batch_id``.

    Ranges and messages meet by blocks of offsets, so a message is compared with
    the few ranges around it, however many batches were saved.
    """
    ranges = checkpoints.where(
        (F.col("query_name") == query_name) & F.col("committed") & (F.col("start_offset") < F.col("end_offset"))
    )
    blocks = F.sequence(F.expr(f"start_offset div {OFFSETS}"), F.expr(f"(end_offset - 1) div {OFFSETS}"))
    placed = ranges.select("kafka_partition", "batch_id", "start_offset", "end_offset", F.explode(blocks).alias("block"))
    offset = F.col("kafka_offset")
    return (
        messages.withColumn("block", F.expr(f"kafka_offset div {OFFSETS}"))
        .join(placed, ["kafka_partition", "block"])
        .where((offset >= F.col("start_offset")) & (offset < F.col("end_offset")))
        .drop("block", "start_offset", "end_offset")
    )


def resumed_messages(messages: DataFrame, checkpoints: DataFrame, query_name: str) -> DataFrame:
    """The messages that a restarted query still has to read, with ``batch_id`` and ``rerun``.

    A message within the saved range of an unfinished batch belongs to that
    batch again (the lowest id if several hold it).  All others form one new
    batch, numbered after the greatest saved one.
    """
    mine = checkpoints.where(F.col("query_name") == query_name)
    planned = F.when(~F.col("committed"), F.struct("batch_id", "start_offset", "end_offset"))
    # One row per topic partition, with a range for each unfinished batch.
    unfinished = mine.groupBy("kafka_partition").agg(F.sort_array(F.collect_list(planned)).alias("ranges"))
    following = mine.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    offset = F.col("kafka_offset")
    holding = F.filter("ranges", lambda r: (offset >= r["start_offset"]) & (offset < r["end_offset"]))
    saved = F.get(holding, F.lit(0))["batch_id"]
    rest = messages_from(messages, resume_offsets(checkpoints, query_name, messages))
    return (
        rest.join(unfinished, "kafka_partition", "left")
        .withColumns({"batch_id": F.coalesce(saved, F.lit(following).cast("bigint")), "rerun": saved.isNotNull()})
        .drop("ranges")
    )


def run_resumed(batches: DataFrame, query_name: str, run: Callable[[DataFrame, int], None], progress_dir: str) -> None:
    """Run every batch of ``batches`` in the order of its id, and record each as committed once it is done.

    ``batches`` is the stored result of :func:`resumed_messages`, partitioned by
    ``batch_id``: the unfinished batches of one query and one more, so there are few.
    Progress is written below ``progress_dir`` in the form of the saved one.
    """
    ids = [r["batch_id"] for r in batches.select("batch_id").distinct().orderBy("batch_id").collect()]
    for batch_id in ids:
        batch = batches.where(F.col("batch_id") == batch_id)
        run(batch.drop("batch_id", "rerun"), batch_id)
        done = batch.groupBy("kafka_partition").agg(
            F.min("kafka_offset").alias("start_offset"), (F.max("kafka_offset") + 1).alias("end_offset")
        )
        done.select(
            F.lit(query_name).alias("query_name"), F.lit(batch_id).cast("bigint").alias("batch_id"), "*",
            F.lit(True).alias("committed"),
        ).coalesce(1).write.mode("overwrite").parquet(f"{progress_dir}/batch={batch_id}")
