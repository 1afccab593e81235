"""A table of fixed size that lets pass all keys of a large set, and few others.

It thins out rows before they are joined with the set itself, which may be too
large for one machine.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table.  More keys than that let more others pass, but never stop one of the set.
PLACES = 1 << 26


def sieve_of(keys: DataFrame, key: str) -> Broadcast:
    """The table for the string or binary column ``key``, for use with ``may_hold``."""
    place = F.crc32(key) % PLACES
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    rows = (
        keys.select(place.alias("place"))
        .groupBy(F.expr("place div 64").alias("part"))
        .agg(F.bit_or(bit).alias("bits"))
        .toPandas()
    )
    table = np.zeros(PLACES // 64, dtype="<i8")
    table[rows["part"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return keys.sparkSession.sparkContext.broadcast(table.tobytes())


def may_hold(table: bytes, key: bytes) -> bool:
    place = crc32(key) % PLACES
    return bool(table[place >> 3] >> (place & 7) & 1)
