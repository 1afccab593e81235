"""Column expressions: message decoding, time parsing and JSON encoding."""

from changefeed.functions.decode import (
    body_is_object,
    decode_messages,
    event_time_from_text,
    parse_wire,
)
from changefeed.functions.encode import dead_letter_json, event_message_json, iso_utc_text

__all__ = [
    "body_is_object",
    "event_time_from_text",
    "parse_wire",
    "dead_letter_json",
    "event_message_json",
    "iso_utc_text",
]
