"""Key normalisation: phones, operator names, transaction ids and card digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def phone_key(c: Column | str, n: int = 10) -> Column:
    """Last ``n`` characters of a phone, so ``+79…``, ``89…`` and bare forms agree.

    Punctuation and spaces are kept; shorter text stays whole and null stays null.
    """
    return F.right(F.col(c) if isinstance(c, str) else c, F.lit(n))


def strip_prefix(c: Column | str, n: int = 4) -> Column:
    """Drop the first ``n`` characters (the call report's extension prefix)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substr(col, F.lit(n + 1))


def trailing_id(c: Column | str, n: int = 11) -> Column:
    """Last ``n`` characters of a comment, where warm-card changes name the transaction."""
    return F.right(F.col(c) if isinstance(c, str) else c, F.lit(n))


def trim_space(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) around the text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_valid_id(c: Column | str, max_digits: int = 18) -> Column:
    """True when the text, trimmed of surrounding white space, is 1 to ``max_digits`` ASCII digits.

    Null text gives false, never null, so the result splits rows cleanly in two.
    """
    return F.coalesce(trim_space(c).rlike(rf"^[0-9]{{1,{max_digits}}}\z"), F.lit(False))


def integer_key(c: Column | str, max_digits: int = 18) -> Column:
    """The transaction id as a 64-bit integer when valid (leading zeros are lost), else null."""
    return F.when(is_valid_id(c, max_digits), trim_space(c).cast("long"))


def card_fragment(c: Column | str) -> Column:
    """Card digits of a masked CRM card number.

    More than 8 characters (``987654XXX1234``): characters 10 to 13; otherwise characters
    4 to 8 (``XXX1234`` gives ``1234``). Null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(col) > 8, F.substring(col, 10, 4)).otherwise(F.substring(col, 4, 5))


def null_safe_parts(cols: list[str], prefix: str = "_k") -> list[tuple[str, Column]]:
    """Encode nullable key columns as (is-null flag, value) pairs.

    Plain equality on the encoded columns is null-safe equality on the originals, and the
    encoded columns can serve both as window partition keys and as join keys, so a window
    and a later join share one hash partitioning.
    """
    parts: list[tuple[str, Column]] = []
    for i, name in enumerate(cols):
        col = F.col(name)
        parts.append((f"{prefix}n{i}", col.isNull()))
        parts.append((f"{prefix}v{i}", F.coalesce(col.cast("string"), F.lit(""))))
    return parts
