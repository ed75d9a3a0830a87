"""Key joins used by the controls: existence, absence and plain matches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_condition(left_keys: list[str], right_keys: list[str], null_safe: bool) -> Column:
    conds = [
        F.col(lk).eqNullSafe(F.col(rk)) if null_safe else F.col(lk) == F.col(rk)
        for lk, rk in zip(left_keys, right_keys)
    ]
    return reduce(lambda a, b: a & b, conds)


def _distinct_keys(right: DataFrame, keys: list[str], right_keys: list[str] | None) -> tuple:
    src = right_keys or keys
    renamed = [f"__rk{i}" for i in range(len(keys))]
    slim = right.select(*[F.col(c).alias(r) for c, r in zip(src, renamed)]).distinct()
    return slim, renamed


def anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    right_keys: list[str] | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Left rows whose keys occur on no right row; left repeats survive.

    The right side is first reduced to its distinct keys, which is a map-side aggregation, so a
    key repeated on a third of the right rows still crosses the shuffle only a few times.
    With ``null_safe`` a null key matches a null key.
    """
    slim, renamed = _distinct_keys(right, keys, right_keys)
    return left.join(slim, _key_condition(keys, renamed, null_safe), "left_anti")


def semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    right_keys: list[str] | None = None,
    null_safe: bool = True,
) -> DataFrame:
    """Left rows whose keys occur on some right row; left repeats survive."""
    slim, renamed = _distinct_keys(right, keys, right_keys)
    return left.join(slim, _key_condition(keys, renamed, null_safe), "left_semi")


def possible_matches(left: DataFrame, right: DataFrame, keys: list[str], bits: int = 1 << 24) -> DataFrame:
    """Left rows whose keys may occur on the right, found before any shuffle of ``left``.

    The right side's keys are hashed into a bitmap of ``bits`` bits, whose 64-bit words are broadcast: at
    most ``bits / 64`` rows, however large the tables are. No match is lost, as nulls equal nulls and key
    columns have the same types on both sides; a few other rows pass, and more when the right
    side has many keys.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(bits))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = right.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(F.bit_or("__bit").alias("__set"))
    found = (word == F.col("__word")) & (F.col("__set").bitwiseAND(bit) != 0)
    return left.join(F.broadcast(words), found, "left_semi")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that more than one row has."""
    return df.groupBy(key).agg(F.count("*").alias("__n")).where("__n > 1").select(key)


def match_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on one key, which appears once; nulls never match, repeats multiply."""
    return left.join(right, on=key, how="inner")


def pad_missing(df: DataFrame, schema_like: DataFrame) -> DataFrame:
    """Add the columns of ``schema_like`` missing from ``df`` as typed nulls."""
    have = set(df.columns)
    extra = [
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema_like.schema.fields
        if f.name not in have
    ]
    return df.select("*", *extra)


def unmatched_both_ways(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """(left rows without a right match, right rows without a left match), null-safe on keys.

    Each side is padded with the other side's columns as typed nulls.
    """
    left_only = pad_missing(anti_join(left, right, keys), right)
    right_only = pad_missing(anti_join(right, left, keys), left)
    return left_only, right_only


def combine_exceptions(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; absent columns become nulls."""
    return a.unionByName(b, allowMissingColumns=True)
