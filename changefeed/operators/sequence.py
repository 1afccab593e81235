"""Each row with the one that follows it in time, however long one key's history is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, order: Sequence[str], name: str = "next") -> DataFrame:
    """``rows`` with a struct ``name`` of the ``order`` columns of the key's next row, null for the last one.

    The first of ``order`` is a time that is never null.  Rows are put in order
    within each key and day, so a busy key is spread over as many tasks as it has
    days; the last row of a day then takes the first one of the key's next day.
    """
    entry = F.struct(*order)
    by_day = rows.withColumn("_day", F.to_date(order[0]))
    within = Window.partitionBy(key, "_day").orderBy(*order)
    days = by_day.groupBy(key, "_day").agg(F.min(entry).alias("_first"))
    days = days.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_later"))
    return (
        by_day.withColumn(name, F.lead(entry).over(within))
        .join(days, [key, "_day"])
        .withColumn(name, F.coalesce(name, "_later"))
        .drop("_day", "_later")
    )
