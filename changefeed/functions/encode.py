"""Encode rows as JSON message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with microseconds and a zone, e.g. 2026-05-20T10:00:00.000000Z.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def dead_letter_json(*cols: str) -> Column:
    """One JSON object of the given columns; null members are omitted.

    Times are written as ISO-8601 text of the instant in the session zone
    (UTC in every job of this library).
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": ISO_INSTANT_FORMAT})


def iso_utc_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' with a fraction only when it is non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.regexp_replace(F.format_string(".%06d", micros), "0+$", "")
    return F.when(ts.isNull(), F.lit(None)).when(micros == 0, whole).otherwise(F.concat(whole, fraction))


def event_message_json(
    event_id: Column, op: Column, order_id: Column, user_id: Column,
    amount: Column, status: Column, event_time: Column,
) -> Column:
    """A wire-event JSON body; event_time is rendered by ``iso_utc_text``."""
    return F.to_json(
        F.struct(
            event_id.alias("event_id"),
            op.alias("op"),
            order_id.alias("order_id"),
            user_id.alias("user_id"),
            amount.alias("amount"),
            status.alias("status"),
            iso_utc_text(event_time).alias("event_time"),
        )
    )
