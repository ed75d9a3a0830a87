"""Time parsing and arithmetic on wall-clock timestamps without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dotted form and ISO form, both with seconds.
_DOTTED = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_parse_timestamp(c: Column | str) -> Column:
    """Read ``dd.MM.yyyy HH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``.

    The text is rearranged to ISO and cast, which keeps the value zone-free. An impossible
    date or time, or any other layout, gives null. Nothing is trimmed.
    """
    col = _c(c)
    iso = (
        F.when(col.rlike(_DOTTED), F.regexp_replace(col, _DOTTED, "$3-$2-$1 $4"))
        .when(col.rlike(_ISO), col)
    )
    return iso.try_cast("timestamp_ntz")


def parse_timestamp(c: Column | str, what: str = "time") -> Column:
    """Like :func:`try_parse_timestamp`, but non-null text that does not parse fails the job."""
    col = _c(c)
    parsed = try_parse_timestamp(col)
    return F.when(
        col.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), col)),
    ).otherwise(parsed)


def is_bad_timestamp_text(c: Column | str) -> Column:
    """True for non-null text in neither accepted layout or with an impossible date or time."""
    col = _c(c)
    return col.isNotNull() & try_parse_timestamp(col).isNull()


def default_next_midnight(c: Column | str, base: Column | str) -> Column:
    """``c`` when present, else 00:00 of the day after ``base``'s date (null when both are)."""
    nxt = F.date_add(F.to_date(_c(base)), 1).cast("timestamp_ntz")
    return F.coalesce(_c(c), nxt)


def add_minutes(c: Column | str, minutes: int) -> Column:
    """Shift a timestamp by whole minutes."""
    return _c(c) + F.make_dt_interval(mins=F.lit(minutes))


def clock_distance(ts: Column | str, hour: Column | str, minute: Column | str) -> Column:
    """|60*(hour(ts) - hour) + minute(ts) - minute|: clock minutes, ignoring date and seconds.

    There is no wrap at midnight: 23:58 and 00:03 are 1435 minutes apart.
    """
    t = _c(ts)
    return F.abs((F.hour(t) - _c(hour)) * 60 + F.minute(t) - _c(minute))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end``, to the microsecond."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``; zone-free on ``timestamp_ntz`` values."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))
