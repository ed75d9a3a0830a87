"""Questions about the points of a key that lie in an interval of time, and the pairs themselves.

Matching blocks to calls by phone (and operator) and a time window is a range join. A plain
keyed join with the window as a residual condition evaluates every pair of rows that share a
key, which explodes on busy numbers such as a service line that receives a tenth of all calls.

The operators here cut the calendar into buckets of about 72 minutes, and longer stretches into
blocks of doubling length. An interval becomes a piece for the bucket of each end and at most two
pieces for each length in between, so even one that ends in the year 9999 has fewer than 60. Points
take part at the lengths in use only, and only where some piece asks for them: the rest are dropped
by a bitmap of fixed size before any shuffle. Inside a block, pieces and points are ordered
by time and a running value answers the question without forming pairs:

* :func:`earliest_point_within`: a running minimum of the time, newest first.
* :func:`least_within`: a running minimum of any value, from both ends of a block.
* :func:`sums_within`: running sums; what lies in the interval is the sum at its end minus that
  before its start.

Points of long blocks are first reduced to one row for each block, so a busy key is spread over
many groups of bounded size. :func:`interval_pairs` joins pieces and points where the output
is the pairs. :func:`clock_pieces` and :func:`clock_points` turn "near a clock time, on any day of
a period" into intervals on a clock, keyed by blocks of days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardaudit.functions.keys import null_safe_parts
from cardaudit.functions.times import micros_between
from cardaudit.operators.joins import anti_join, possible_matches, semi_join

BUCKET = 32  # 2**32 microseconds, about 72 minutes
NEAR = 3  # blocks of up to 2**3 buckets hold the points themselves

_ORIGIN = "timestamp_ntz '1970-01-01 00:00:00'"
_BLOCK = ["__level", "__block", "__side"]
_AT = "__at"
_UP, _DOWN = 0, 1


def _encoded(keys: list[str]) -> tuple[list[str], list[Column]]:
    parts = null_safe_parts(keys, prefix="__k")
    return [name for name, _ in parts], [expr.alias(name) for name, expr in parts]


def _micros(ts: str) -> Column:
    return micros_between(F.expr(_ORIGIN), F.col(ts))


def _shifted(value: Column, level: Column | int) -> Column:
    return F.call_function("shiftright", value, F.lit(level) if isinstance(level, int) else level)


def doubling_blocks(first: Column, last: Column) -> Column:
    """The numbers ``first`` to ``last`` as an array of ``(level, block)``, shortest blocks first.

    A block holds the ``2**level`` numbers from ``block * 2**level``. At most two blocks of each
    length are needed. The array is empty when ``last`` is below ``first``.
    """
    end = last + 1

    def of_length(level: Column) -> Column:
        low, high = -_shifted(-first, level), _shifted(end, level)
        left = F.when((low < high) & (low % 2 != 0), F.struct(level.alias("level"), low.alias("block")))
        right = F.when((low < high) & (high % 2 != 0), F.struct(level.alias("level"), (high - 1).alias("block")))
        return F.array(left, right)

    lengths = F.sequence(F.lit(0), F.log2(F.greatest(end - first, F.lit(1))).cast("int") + 1)
    blocks = F.filter(F.flatten(F.transform(lengths, of_length)), lambda block: block.isNotNull())
    return F.when(last >= first, blocks).otherwise(F.slice(blocks, 1, 0))


def _with_pieces(df: DataFrame, pieces: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """One row for each piece of ``[__lo, __hi]``: those of its ends and the whole blocks between."""
    first, last = _shifted(F.col("__lo"), BUCKET), _shifted(F.col("__hi"), BUCKET)
    piece = F.explode(pieces(first, last, doubling_blocks(first + 1, last - 1)))
    df = df.where(F.col("__lo") <= F.col("__hi")).withColumn("__piece", piece)
    return df.select("*", *[F.col(f"__piece.{c}").alias(f"__{c}") for c in ("level", "block", "side", "at")]).drop("__piece")


def _piece(level, block, side, at) -> Column:
    parts = {"level": F.lit(level).cast("int") if isinstance(level, int) else level, "block": block, "side": F.lit(side), "at": at}
    return F.struct(*[part.alias(name) for name, part in parts.items()])


def _up_to(
    pieces: DataFrame, points: DataFrame, keys: list[str], combine: dict[str, Callable],
    used: list[tuple[int, int]] | None = None,
) -> DataFrame:
    """Each piece with the combined values of the points in its block up to its place.

    ``points`` has the keys, the time ``__t`` in microseconds and the columns of ``combine``, which names
    the aggregate function of each. Going up, a point's place is its time; going down, its negative.
    ``used`` has the pieces' lengths and sides where they are known beforehand.
    """
    group = [*keys, *_BLOCK]
    used = used or [tuple(row) for row in pieces.select("__level", "__side").distinct().collect()]

    def copies(kinds: list[tuple[int, int]]) -> DataFrame:
        each = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(side).alias("side")) for level, side in kinds])
        rows = points.withColumn("__copy", F.explode(each)).select(
            *keys, *combine, F.col("__copy.level").alias("__level"), F.col("__copy.side").alias("__side"),
            _shifted(F.col("__t"), F.col("__copy.level") + BUCKET).alias("__block"),
            F.when(F.col("__copy.side") == _UP, F.col("__t")).otherwise(-F.col("__t")).alias(_AT),
        )
        return possible_matches(rows, pieces, group)

    rows = copies([kind for kind in used if kind[0] <= NEAR] or [(0, _UP)])
    far = [kind for kind in used if kind[0] > NEAR]
    if far:
        whole = copies(far).groupBy(*group).agg(*[f(c).alias(c) for c, f in combine.items()], F.min(_AT).alias(_AT))
        rows = rows.unionByName(whole)
    order = Window.partitionBy(*group).orderBy(_AT, "__asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        pieces.withColumn("__asks", F.lit(True))
        .unionByName(rows.withColumn("__asks", F.lit(False)), allowMissingColumns=True)
        .withColumns({c: f(c).over(order) for c, f in combine.items()})
        .where("__asks")
    )


def earliest_point_within(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    lo: str,
    hi: str,
    point_at: str,
    by: list[str],
    out: str = "first_at",
    longest_minutes: int | None = None,
) -> DataFrame:
    """Per group ``by`` of left rows: the earliest point lying in any of the rows' ``[lo, hi]``.

    Keys compare null-safely; both ends are inclusive; a row with a null bound holds no point.
    Returns one row per group that has at least one row with both bounds in order, with ``out``
    null when no point falls inside. ``left`` is read several times, once less where no interval is longer
    than ``longest_minutes``.
    """
    knames, kexprs = _encoded(keys)
    asked = left.select(*by, *kexprs, _micros(lo).alias("__lo"), _micros(hi).alias("__hi"), F.col(hi).alias("__end"))

    def pieces(first: Column, last: Column, between: Column) -> Column:
        start = -F.col("__lo")
        ends = F.array_distinct(F.array(_piece(0, first, _DOWN, start), _piece(0, last, _DOWN, start)))
        return F.concat(ends, F.transform(between, lambda b: _piece(b.level, b.block, _DOWN, start)))

    points = right.where(F.col(point_at).isNotNull()).select(
        *kexprs, _micros(point_at).alias("__t"), F.col(point_at).alias("__value")
    )
    short = longest_minutes is not None and longest_minutes * 60_000_000 <= 1 << BUCKET
    found = _up_to(_with_pieces(asked, pieces), points, knames, {"__value": F.min}, [(0, _DOWN)] if short else None)
    inside = F.when(F.col("__value") <= F.col("__end"), F.col("__value"))
    return found.groupBy(*by).agg(F.min(inside).alias(out))


def least_within(
    left: DataFrame, right: DataFrame, keys: list[str], lo: str, hi: str, point_at: str, value: str,
    by: list[str], out: str,
) -> DataFrame:
    """Per group ``by`` of left rows: the least ``value`` of the points in any of the rows' ``[lo, hi]``.

    Keys, ends and groups as in :func:`earliest_point_within`; null values are passed over. An interval
    inside one bucket is split where its ends first fall into different halves of a block, so that each part
    reaches an end of its half.
    """
    knames, kexprs = _encoded(keys)
    asked = left.select(*by, *kexprs, _micros(lo).alias("__lo"), _micros(hi).alias("__hi"))

    def pieces(first: Column, last: Column, between: Column) -> Column:
        start, end = F.col("__lo"), F.col("__hi")
        half = F.least(F.length(F.bin(start.bitwiseXOR(end))) - 1, F.lit(BUCKET))
        ends = F.array(
            _piece(half - BUCKET, _shifted(start, half), _DOWN, -start), _piece(half - BUCKET, _shifted(end, half), _UP, end)
        )
        return F.concat(ends, F.transform(between, lambda b: _piece(b.level, b.block, _UP, end)))

    points = right.where(F.col(point_at).isNotNull() & F.col(value).isNotNull()).select(
        *kexprs, _micros(point_at).alias("__t"), F.col(value).alias("__value")
    )
    found = _up_to(_with_pieces(asked, pieces), points, knames, {"__value": F.min})
    return found.groupBy(*by).agg(F.min("__value").alias(out))


def sums_within(
    left: DataFrame, right: DataFrame, keys: list[str], lo: str, hi: str, point_at: str, values: list[str],
    by: list[str],
) -> DataFrame:
    """Per group ``by`` of left rows: the sums of ``values`` over the points in each row's ``[lo, hi]``.

    Keys, ends and groups as in :func:`earliest_point_within`; a point in the intervals of several rows
    counts for each of them, and null values count as 0.
    """
    knames, kexprs = _encoded(keys)
    asked = left.select(*by, *kexprs, _micros(lo).alias("__lo"), _micros(hi).alias("__hi"))

    def pieces(first: Column, last: Column, between: Column) -> Column:
        start, end = F.col("__lo"), F.col("__hi")
        ends = F.array(_piece(0, first, _UP, start - 1), _piece(0, last, _UP, end))
        rest = F.when(first < last, F.array(_piece(0, first, _UP, end))).otherwise(F.slice(ends, 1, 0))
        return F.concat(ends, rest, F.transform(between, lambda b: _piece(b.level, b.block, _UP, end)))

    points = right.where(F.col(point_at).isNotNull()).select(
        *kexprs, _micros(point_at).alias("__t"), *[F.coalesce(F.col(v), F.lit(0)).alias(f"__{v}") for v in values]
    )
    found = _up_to(_with_pieces(asked, pieces), points, knames, {f"__{v}": F.sum for v in values})
    before_start = F.col(_AT) < F.col("__lo")
    return found.groupBy(*by).agg(*[
        F.sum(F.when(before_start, -F.col(f"__{v}")).otherwise(F.col(f"__{v}"))).alias(v) for v in values
    ]).fillna(0, values)


def interval_pairs(
    left: DataFrame, right: DataFrame, keys: list[str], lo: str, hi: str, point_at: str
) -> DataFrame:
    """Every (left row, right row) with equal keys and ``lo <= point_at <= hi``.

    Keys compare null-safely. Pieces are equi-joined with the points of their block, so each matching
    pair is produced once and only rows of the same key and block are ever compared.
    Apart from ``keys``, the two inputs must not share column names; the keys are returned
    once, from the left side.
    """
    knames, kexprs = _encoded(keys)
    first, last = _shifted(_micros(lo), BUCKET), _shifted(_micros(hi), BUCKET)
    pieces = (
        left.where(F.col(lo) <= F.col(hi)).select("*", *kexprs, F.explode(doubling_blocks(first, last)).alias("__piece"))
        .select("*", F.col("__piece.level").alias("__level"), F.col("__piece.block").alias("__block")).drop("__piece")
    )
    levels = [row[0] for row in pieces.select("__level").distinct().collect()] or [0]
    rcols = [c for c in right.columns if c not in keys]
    points = right.where(F.col(point_at).isNotNull()).select(
        *rcols, *kexprs, F.explode(F.array(*[F.lit(level) for level in levels])).alias("__level")
    )
    points = points.withColumn("__block", _shifted(_micros(point_at), F.col("__level") + BUCKET))
    on = [*knames, "__level", "__block"]
    pairs = pieces.join(possible_matches(points, pieces, on), on=on, how="inner").where(
        (F.col(point_at) >= F.col(lo)) & (F.col(point_at) <= F.col(hi))
    )
    return pairs.select(*left.columns, *rcols)


def _by_existence(left: DataFrame, hits: DataFrame, how: str) -> DataFrame:
    """Left rows that are, or are not, among ``hits``. Equal rows have equal answers, so repeats stay right."""
    join = {"left_semi": semi_join, "left_anti": anti_join}[how]
    return join(left, hits, left.columns)


def interval_join(
    left: DataFrame, right: DataFrame, keys: list[str], at: str, start: str, end: str, how: str = "inner"
) -> DataFrame:
    """Join left rows holding ``[start, end]`` with right rows whose ``at`` lies inside it.

    ``inner`` returns the pairs (see :func:`interval_pairs`); ``left_semi`` and ``left_anti``
    return the left rows with, or without, such a right row, and no pairs are formed. Keys compare
    null-safely; a null bound never matches.
    """
    if how == "inner":
        return interval_pairs(left, right, keys, start, end, at)
    cols = list(left.columns)
    found = earliest_point_within(left, right.select(*keys, at), keys, start, end, at, cols, "__first")
    return _by_existence(left, found.where("__first is not null").select(*cols), how)


DAYS = ["day_level", "days"]


def _day(ts: str) -> Column:
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")


def _clock(ts: str) -> Column:
    """The time of day, as a time on 1970-01-01."""
    return F.expr(_ORIGIN) + (F.col(ts) - F.to_date(ts).cast("timestamp_ntz"))


def clock_pieces(
    df: DataFrame, hour: str, minute: str, start: str, end: str, tolerance: int = 10,
    lo: str = "clock_lo", hi: str = "clock_hi",
) -> DataFrame:
    """Cut each row's ``[start, end]`` near a clock time into intervals of the clock on blocks of days.

    A time ``t`` is near ``hour:minute`` when ``|60*(hour(t) - hour) + minute(t) - minute|`` is
    at most ``tolerance``, ignoring date and seconds and without wrapping at midnight. The first and the
    last day have a piece each, cut to ``start`` and ``end``; the days between form blocks of doubling
    length (``day_level``, ``days``) with the same ``[lo, hi]`` on the clock. Empty pieces are dropped, and a row
    with a null bound or clock time gives none. Points are matched by :func:`clock_points`.
    """
    promised = F.col(hour) * 60 + F.col(minute)
    first_minute, last_minute = F.greatest(promised - tolerance, F.lit(0)), F.least(promised + tolerance, F.lit(1439))
    opens = F.expr(_ORIGIN) + F.make_dt_interval(mins=first_minute)
    closes = F.expr(_ORIGIN) + F.make_dt_interval(mins=last_minute + 1) - F.expr("INTERVAL '0.000001' SECOND")
    first, last = _day(start), _day(end)

    def piece(level: Column, days: Column, low: Column, high: Column) -> Column:
        return F.struct(level.alias("day_level"), days.alias("days"), low.alias(lo), high.alias(hi))

    from_start, to_end = F.greatest(opens, _clock(start)), F.least(closes, _clock(end))
    one_day = F.array(piece(F.lit(0), first, from_start, to_end))
    ends = F.array(piece(F.lit(0), first, from_start, closes), piece(F.lit(0), last, opens, to_end))
    between = F.transform(doubling_blocks(first + 1, last - 1), lambda b: piece(b.level, b.block, opens, closes))
    usable = (F.col(start) <= F.col(end)) & promised.isNotNull() & (first_minute <= last_minute)
    pieces = F.explode(F.when(first == last, one_day).otherwise(F.concat(ends, between))).alias("__clock")
    return df.where(usable).select("*", pieces).select(*df.columns, "__clock.*").where(F.col(lo) <= F.col(hi))


def _day_levels(pieces: DataFrame) -> list[int]:
    return [row[0] for row in pieces.select("day_level").distinct().collect()] or [0]


def clock_points(
    points: DataFrame, pieces: DataFrame, keys: list[str], at: str, levels: list[int] | None = None
) -> DataFrame:
    """Points with their time of day ``clock_at``, once for each length of day block that ``pieces`` have."""
    each = F.explode(F.array(*[F.lit(level) for level in levels or _day_levels(pieces)]))
    copies = points.where(F.col(at).isNotNull()).withColumn("day_level", each)
    copies = copies.withColumn("days", _shifted(_day(at), F.col("day_level"))).withColumn("clock_at", _clock(at))
    return possible_matches(copies, pieces, [*keys, *DAYS])


def first_points_near_clock(
    pieces: DataFrame, points: DataFrame, keys: list[str], at: str, by: list[str], out: str, tolerance: int = 10
) -> DataFrame:
    """Per group ``by`` of :func:`clock_pieces`: the earliest point near the clock time, or null.

    A piece of a single day is an interval of time. For those of several days, which hold whole minutes,
    the points are first reduced to the earliest in each minute of a block of days.
    """
    midnight = F.col("days") * F.expr("INTERVAL '1' DAY")
    days = pieces.where("day_level = 0").withColumns({c: F.col(c) + midnight for c in ("clock_lo", "clock_hi")})
    found = earliest_point_within(
        days, points.select(*keys, at), keys, "clock_lo", "clock_hi", at, by, out, longest_minutes=2 * tolerance + 1
    )
    levels = [level for level in _day_levels(pieces) if level > 0]
    if levels:
        blocks = pieces.where("day_level > 0")
        rows = clock_points(points.select(*keys, at), blocks, keys, at, levels)
        minute = F.date_trunc("minute", "clock_at").cast("timestamp_ntz").alias("clock_at")
        rows = rows.groupBy(*keys, *DAYS, minute).agg(F.min(at).alias(at))
        over = least_within(blocks, rows, [*keys, *DAYS], "clock_lo", "clock_hi", "clock_at", at, by, out)
        found = found.union(over).groupBy(*by).agg(F.min(out).alias(out))
    return found


def clock_band_join(
    left: DataFrame, right: DataFrame, keys: list[str], at: str, hour: str, minute: str, start: str, end: str,
    tolerance: int = 10, how: str = "inner",
) -> DataFrame:
    """Join left rows with right rows at ``at`` inside ``[start, end]`` and near a clock time.

    ``inner`` returns each (left row, right row) pair once; ``left_semi``/``left_anti`` return
    left rows with, or without, a match, repeats kept.
    """
    pieces = clock_pieces(left, hour, minute, start, end, tolerance)
    cols = list(left.columns)
    if how == "inner":
        points = clock_points(right, pieces, keys, at)
        pairs = interval_pairs(pieces, points, [*keys, *DAYS], "clock_lo", "clock_hi", "clock_at")
        return pairs.select(*cols, *[c for c in right.columns if c not in keys])
    found = first_points_near_clock(pieces, right, keys, at, cols, "__first", tolerance)
    return _by_existence(left, found.where("__first is not null").select(*cols), how)
