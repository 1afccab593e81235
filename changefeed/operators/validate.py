"""Split decoded events into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.schemas import REQUIRED_FIELDS, UPSERT_OPS


def is_valid(required: Iterable[str] = REQUIRED_FIELDS) -> Column:
    """True when every required field is non-null (never null itself)."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def valid_events(df: DataFrame, required: Iterable[str] = REQUIRED_FIELDS) -> DataFrame:
    """Rows whose required fields are all present; an empty string is present."""
    return df.filter(is_valid(required))


def invalid_events(df: DataFrame, required: Iterable[str] = REQUIRED_FIELDS) -> DataFrame:
    """The exact complement of ``valid_events``."""
    return df.filter(~is_valid(required))


def upsert_events(df: DataFrame, ops: Iterable[str] = UPSERT_OPS, op_col: str = "op") -> DataFrame:
    """Creates and updates only (exact op codes)."""
    return df.filter(F.col(op_col).isin(list(ops)))
