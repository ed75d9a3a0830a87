"""Column functions: key normalisation, text extraction and time handling."""

from cardaudit.functions.keys import (
    card_fragment,
    integer_key,
    is_valid_id,
    null_safe_parts,
    phone_key,
    strip_prefix,
    trailing_id,
)
from cardaudit.functions.text import (
    complete_year,
    extract_datetime_text,
    first_digit_run,
    has_datetime_text,
    merge_alternatives,
    parse_sms_time,
    promised_time,
)
from cardaudit.functions.times import (
    add_minutes,
    clock_distance,
    default_next_midnight,
    is_bad_timestamp_text,
    micros_between,
    minutes_between,
    parse_timestamp,
    try_parse_timestamp,
    whole_seconds_between,
)

__all__ = [
    "add_minutes",
    "card_fragment",
    "complete_year",
    "clock_distance",
    "default_next_midnight",
    "extract_datetime_text",
    "first_digit_run",
    "has_datetime_text",
    "integer_key",
    "is_bad_timestamp_text",
    "is_valid_id",
    "merge_alternatives",
    "micros_between",
    "minutes_between",
    "null_safe_parts",
    "parse_sms_time",
    "parse_timestamp",
    "phone_key",
    "promised_time",
    "strip_prefix",
    "trailing_id",
    "try_parse_timestamp",
    "whole_seconds_between",
]
