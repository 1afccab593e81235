"""Pick one row per key: newest event time, then greatest event id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "order_id",
    order: Sequence[str] = ("event_time", "event_id"),
) -> DataFrame:
    """Each key's newest row; nulls rank lowest, strings compare by code point.

    ``row_number() == 1`` lets Spark plan a ``WindowGroupLimit`` on both sides
    of the shuffle, so every map task keeps one row per key before shuffling:
    a hot key costs one row per task, not its whole traffic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
