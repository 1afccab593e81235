"""Read the lake tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.functions.decode import decode_messages
from changefeed.operators.validate import valid_events
from changefeed.schemas import STATE_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Parquet pushes filters and prunes columns."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed copy of the ``orders_raw`` topic."""
    return read_table(spark, data_dir, "orders_raw")


def decoded_messages(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """``orders_raw`` decoded; ``extra`` raw columns are carried along."""
    keep = ("kafka_partition", "kafka_offset", *extra)
    return decode_messages(raw_messages(spark, data_dir), keep=keep)


def accepted_messages(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Decoded messages the ingest job accepts."""
    return valid_events(decoded_messages(spark, data_dir, *extra))


def one_per_position(df: DataFrame) -> DataFrame:
    """Collapse landing copies: each (kafka_partition, kafka_offset) once.

    Copies of a position are exact, so any survivor is the same row.
    """
    return df.dropDuplicates(["kafka_partition", "kafka_offset"])


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders_bronze")


def state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders_current")


# Table definitions of the lake: event log by micro-batch, state table by part, metrics by day.
TABLE_DDL = {
    "orders_bronze": (
        "event_id STRING, op STRING, order_id BIGINT, user_id STRING, amount BIGINT, status STRING, "
        "event_time TIMESTAMP, ingest_time TIMESTAMP, batch BIGINT",
        "batch",
    ),
    "orders_current_parts": (
        "order_id BIGINT, user_id STRING, amount BIGINT, status STRING, event_time TIMESTAMP, "
        "last_event_id STRING, updated_at TIMESTAMP, key_partition INT",
        "key_partition",
    ),
    "orders_status_metrics_5m": (
        "window_start TIMESTAMP, window_end TIMESTAMP, status STRING, order_count BIGINT, "
        "total_amount BIGINT, window_day DATE",
        "window_day",
    ),
}


def create_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the database and the three lake tables under ``location`` if absent.

    The state table is a view of its parts, without the rows that mark empty
    ones (see :mod:`changefeed.sources.state`).  Parquet tables cannot partition by a ``days()`` transform, so the metrics
    table carries a ``window_day`` column (the date of ``window_start``) as its
    partition.  Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, (columns, partition) in TABLE_DDL.items():
        table = name.removesuffix("_parts")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet PARTITIONED BY ({partition}) "
            f"LOCATION '{location.rstrip('/')}/{table}'"
        )
        names.append(f"{database}.{table}")
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS `{database}`.orders_current AS SELECT {', '.join(STATE_COLUMNS)} "
        f"FROM `{database}`.orders_current_parts WHERE order_id IS NOT NULL OR key_partition IS NULL"
    )
    return names


def add_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> list[str]:
    """Add those of ``columns`` (name: type) that a table lacks; files written before read as null there.

    Returns the names of the added columns.  Fails if a column exists with another type.
    """
    known = dict(spark.table(table).dtypes)
    changed = [name for name, kind in columns.items() if known.get(name, kind) != kind]
    if changed:
        raise ValueError(f"{table} has other types for {', '.join(changed)}")
    new = {name: kind for name, kind in columns.items() if name not in known}
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{n}` {k}' for n, k in new.items())})")
    return list(new)


def find_partitions(
    spark: SparkSession, database: str, tables: tuple[str, ...] = ("orders_bronze", "orders_current_parts")
) -> None:
    """Make partitions that jobs wrote by their path known to the lake tables."""
    for name in tables:
        spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")
