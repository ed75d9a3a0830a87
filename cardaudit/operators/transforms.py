"""Row and column operators shared by the controls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardaudit.functions.keys import is_valid_id
from cardaudit.functions.times import micros_between
from cardaudit.operators.sizing import settled_if_small
from cardaudit.session import work_root


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove named columns; an unknown name is an error rather than silently ignored."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)


def select_positions(
    df: DataFrame, keep: list[int] | None = None, drop: list[int] | None = None
) -> DataFrame:
    """Keep, or remove, columns by their 0-based position."""
    cols = df.columns
    if keep is not None:
        return df.select(*[F.col(f"`{cols[i]}`") for i in keep])
    dropped = set(drop or [])
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(cols) if i not in dropped])


def rename_columns(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Rename by mapping, or give all columns new names by position."""
    if isinstance(mapping, dict):
        return df.withColumnsRenamed(mapping)
    return df.toDF(*mapping)


def insert_column(df: DataFrame, position: int, name: str, expr: Column) -> DataFrame:
    """Add a computed column at a 0-based position."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(*cols[:position], expr.alias(name), *cols[position:])


def filter_value(df: DataFrame, col: str, value, exclude: bool = False) -> DataFrame:
    """Keep rows equal to ``value``, or with ``exclude`` drop them; exclusion keeps nulls."""
    if exclude:
        return df.where(~F.col(col).eqNullSafe(F.lit(value)))
    return df.where(F.col(col) == F.lit(value))


def filter_prefix(df: DataFrame, col: str, prefix: str, exclude: bool = False) -> DataFrame:
    """Keep rows whose text starts with ``prefix`` (case-sensitive); exclusion keeps nulls.

    Both forms are plain predicates (starts-with, is-null) that the Parquet scan can use.
    """
    starts = F.col(col).startswith(prefix)
    if exclude:
        return df.where(F.col(col).isNull() | ~starts)
    return df.where(starts)


def filter_conditions(
    df: DataFrame, equals: dict[str, object], not_in: tuple[str, list] | None = None
) -> DataFrame:
    """AND of exact equalities, with an optional exclusion list that a null passes."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in equals.items()])
    if not_in is not None:
        col, values = not_in
        cond = cond & (F.col(col).isNull() | ~F.col(col).isin(list(values)))
    return df.where(cond)


def assign_where(df: DataFrame, cond: Column, col: str, value: Column) -> DataFrame:
    """Set ``col`` to ``value`` on rows meeting ``cond``, creating the column if absent."""
    old = F.col(col) if col in df.columns else F.lit(None)
    return df.withColumn(col, F.when(cond, value).otherwise(old))


def tag_rows(df: DataFrame, label: str, col: str = "reason") -> DataFrame:
    """Label every row with a constant text."""
    return df.withColumn(col, F.lit(label))


def union_exports(frames: list[DataFrame]) -> DataFrame:
    """Append exports by column name, padding missing columns with nulls; repeats stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def drop_trailer(
    df: DataFrame, file_col: str = "source_file", row_col: str = "row_no", max_files: int = 200_000
) -> DataFrame:
    """Remove each file's last line (its greatest row number), the export's totals line.

    The per-file maxima come from a map-side aggregation with one row per file, which runs at
    once and is checkpointed, so that the lines are read for it a single time. They are
    broadcast when the file count is within ``max_files``, so the large side never shuffles;
    beyond that a regular keyed anti-join is used.
    """
    last = settled_if_small(df.groupBy(file_col).agg(F.max(row_col).alias("__last_row")), max_files)
    cond = (F.col(file_col).eqNullSafe(F.col("__last_file"))) & (
        F.col(row_col) == F.col("__last_row")
    )
    return df.join(last.withColumnRenamed(file_col, "__last_file"), cond, "left_anti")


def newest_first(keys: list[str], order_by: str, tie_break: list[str]) -> Window:
    """Per-key order: ``order_by`` descending (nulls last), then ``tie_break`` ascending."""
    return Window.partitionBy(*keys).orderBy(
        F.col(order_by).desc_nulls_last(), *[F.col(c).asc() for c in tie_break]
    )


def sort_history(df: DataFrame, keys: list[str], order_by: str, tie_break: list[str]) -> DataFrame:
    """Global newest-first order of a change history, for output."""
    return df.orderBy(
        *[F.col(k).desc_nulls_last() for k in keys],
        F.col(order_by).desc_nulls_last(),
        *[F.col(c).asc() for c in tie_break],
    )


def latest_per_key(
    df: DataFrame, keys: list[str], order_by: str, tie_break: list[str]
) -> DataFrame:
    """The whole newest row of each key; rows with a null key are dropped.

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so each
    map task forwards at most one row per key and a key with huge history stays cheap.
    """
    w = newest_first(keys, order_by, tie_break)
    notnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(notnull)
        .withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def fill_from_previous(
    df: DataFrame, keys: list[str], order_by: str, tie_break: list[str], col: str
) -> DataFrame:
    """Fill a null ``col`` from the next row of the same key in newest-first order.

    One step only: the value taken is the next row's own value before any filling, so a run
    of nulls is not bridged.
    """
    w = newest_first(keys, order_by, tie_break)
    return df.withColumn(col, F.coalesce(F.col(col), F.lead(col).over(w)))


def latest_with_fill(
    df: DataFrame, keys: list[str], order_by: str, tie_break: list[str], col: str
) -> DataFrame:
    """:func:`latest_per_key` after a one-step :func:`fill_from_previous` of ``col``.

    Only each key's two newest rows matter, so the history is cut to two rows per key first
    (a group limit that runs before the shuffle), and the fill and the pick reuse the same
    partitioning and order.
    """
    w = newest_first(keys, order_by, tie_break)
    notnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    top2 = df.where(notnull).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 2)
    return (
        top2.withColumn("__prev", F.lead(col).over(w))
        .where(F.col("__rn") == 1)
        .withColumn(col, F.coalesce(F.col(col), F.col("__prev")))
        .drop("__rn", "__prev")
    )


def positions_with_next(
    df: DataFrame,
    key: str,
    order: list[Column],
    col: str,
    position: str = "position",
    next_col: str = "next_value",
    partitions: int | None = None,
) -> DataFrame:
    """Number each key's rows 1, 2, … in ``order`` and give each row the next row's ``col``.

    Works when one key holds a large share of all rows. Rows are range-partitioned on
    (key, order), so a busy key spans several tasks in order; each task numbers its own run of
    the key, and a small aggregate of one row per (task, key) supplies the offset of each run
    and the first value of the following run. ``order`` must be a total order within a key.

    The numbered runs are checkpointed to the shared checkpoint folder: range boundaries come
    from sampling, and the aggregate and the rows must see the same boundaries.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(key), *order)
        .sortWithinPartitions(F.col(key), *order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local_order = Window.partitionBy("__pid", key).orderBy("__seq")
    local = ranged.withColumn("__pos", F.row_number().over(local_order)).withColumn(
        "__lead", F.lead(col).over(local_order)
    )
    runs = local.groupBy("__pid", key).agg(
        F.count(F.lit(1)).alias("__n"), F.min_by(col, "__seq").alias("__first")
    )
    by_run = Window.partitionBy(key).orderBy("__pid")
    runs = runs.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(by_run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).withColumn("__next_first", F.lead("__first").over(by_run))
    joined = local.join(runs, on=["__pid", key], how="inner")
    return joined.select(
        *df.columns,
        (F.col("__pos") + F.col("__offset")).cast("int").alias(position),
        F.when(F.col("__pos") == F.col("__n"), F.col("__next_first"))
        .otherwise(F.col("__lead"))
        .alias(next_col),
    )


def filter_elapsed(df: DataFrame, start: str, end: str, limit_minutes: int) -> DataFrame:
    """Rows where ``end - start`` is strictly more than the limit, to the microsecond."""
    return df.where(micros_between(start, end) > F.lit(limit_minutes * 60_000_000))


def rule_violations(df: DataFrame, key: str, rules, state_col: str, flag_col: str) -> DataFrame:
    """Rows whose fields differ from those their ``key`` value requires.

    Each rule names a key value and the required state and flag (None: any). A null field
    violates; a key value without a rule never violates.
    """
    conds = []
    for rule in rules:
        broken = []
        if rule.card_state is not None:
            broken.append(~F.col(state_col).eqNullSafe(F.lit(rule.card_state)))
        if rule.fraud_flag is not None:
            broken.append(~F.col(flag_col).eqNullSafe(F.lit(rule.fraud_flag)))
        if broken:
            conds.append((F.col(key) == F.lit(rule.status)) & reduce(lambda a, b: a | b, broken))
    if not conds:
        return df.limit(0)
    return df.where(F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False)))


def quarantine_keys(
    df: DataFrame, col: str, max_digits: int = 18
) -> tuple[DataFrame, DataFrame]:
    """(rows whose id is 1 to ``max_digits`` digits after trimming, all other rows)."""
    ok = is_valid_id(col, max_digits)
    return df.where(ok), df.where(~ok)
