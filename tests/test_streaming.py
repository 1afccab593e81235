"""The ingest job: stream output, row accounting, retries, empty batches and checkpoint guards."""

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from changefeed.schemas import  STATE_SCHEMA
from changefeed.streaming.ingest import  refuse_fresh_checkpoint


def _batch(spark, rows):
    schema = "event_id string, op string, order_id bigint, user_id string, amount bigint, status string, event_time timestamp"
    return spark.createDataFrame(rows, schema).withColumn("ingest_time", F.current_timestamp())


def test_fresh_checkpoint_over_existing_output_is_refused(spark):
    root = tempfile.mkdtemp(prefix="ingest-guard-")
    spark.createDataFrame([], STATE_SCHEMA).write.parquet(f"{root}/orders_bronze")
    spark.range(1).write.parquet(f"{root}/orders_bronze/extra")
    with pytest.raises(RuntimeError):
        refuse_fresh_checkpoint(spark, f"{root}/checkpoints/ingest", f"{root}/orders_bronze")


def test_create_tables_is_idempotent(spark):
    from changefeed.sources.tables import create_tables

    root = tempfile.mkdtemp(prefix="lake-ddl-")
    names = create_tables(spark, "changefeed_test_lake", root)
    assert create_tables(spark, "changefeed_test_lake", root) == names
    assert spark.table("changefeed_test_lake.orders_status_metrics_5m").columns[-1] == "window_day"
    assert spark.table("changefeed_test_lake.orders_current").count() == 0


def _part_files(path):
    return {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in Path(path).glob("key_partition=*")}
