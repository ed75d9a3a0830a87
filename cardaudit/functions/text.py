"""Text extraction from free-text fields: callback times and SMS contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operation time inside an SMS: "dd.MM.yyyy<ws>HH:mm:ss" or "dd.MM<ws>HH:mm:ss".
# (?U) makes \s match Unicode white space such as the no-break space; digits stay ASCII.
_FULL = r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}\s[0-9]{2}:[0-9]{2}:[0-9]{2}"
_SHORT = r"[0-9]{2}\.[0-9]{2}\s[0-9]{2}:[0-9]{2}:[0-9]{2}"
SMS_TIME_PATTERN = rf"(?U)({_FULL})|({_SHORT})"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_digit_run(c: Column | str) -> Column:
    """The first maximal run of ASCII digits, or null when there is none."""
    return F.regexp_substr(_c(c), F.lit("[0-9]+"))


def extract_datetime_text(c: Column | str) -> tuple[Column, Column]:
    """The leftmost operation-time text of a message, as (full form, short form).

    Both alternatives sit in one pattern, so the leftmost match wins and, at the same
    place, the longer form. At most one of the two outputs is non-null.
    """
    col = _c(c)
    full = F.nullif(F.regexp_extract(col, SMS_TIME_PATTERN, 1), F.lit(""))
    short = F.nullif(F.regexp_extract(col, SMS_TIME_PATTERN, 2), F.lit(""))
    return full, short


def has_datetime_text(c: Column | str) -> Column:
    """True when the text holds either operation-time form anywhere."""
    return F.coalesce(_c(c).rlike(SMS_TIME_PATTERN), F.lit(False))


def promised_time(c: Column | str, pos: int = 15, length: int = 5) -> tuple[Column, Column]:
    """(hour, minute) promised by a callback comment such as ``Перезвонить в 14:30``.

    Characters ``pos`` to ``pos+length-1`` must split at ':' into exactly two parts of one or
    two ASCII digits; anything else gives nulls for both.
    """
    part = F.substring(_c(c), pos, length)
    ok = F.coalesce(part.rlike(r"^[0-9]{1,2}:[0-9]{1,2}\z"), F.lit(False))
    hour = F.when(ok, F.split(part, ":").getItem(0).cast("int"))
    minute = F.when(ok, F.split(part, ":").getItem(1).cast("int"))
    return hour, minute


def complete_year(c: Column | str, year: int) -> Column:
    """Insert ``.year`` after a leading ``dd.MM`` (a short operation time has no year)."""
    return F.regexp_replace(_c(c), r"^([0-9]{2}\.[0-9]{2})", f"$1.{year:04d}")


def merge_alternatives(*cols: Column | str) -> Column:
    """The first non-null of several alternative extractions (at most one is present)."""
    return F.coalesce(*[_c(c) for c in cols])


def parse_sms_time(c: Column | str) -> Column:
    """Read ``dd.MM.yyyy<ws>HH:mm:ss`` (any single white-space separator) as timestamp_ntz.

    An impossible date or time gives null.
    """
    col = _c(c)
    iso = F.concat(
        F.substring(col, 7, 4), F.lit("-"), F.substring(col, 4, 2), F.lit("-"),
        F.substring(col, 1, 2), F.lit(" "), F.substring(col, 12, 8),
    )
    return iso.try_cast("timestamp_ntz")
