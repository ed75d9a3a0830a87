"""Call control: were blocked clients called, called back and handled in time?

Inputs are the block export (one row per blocked operation and its handling) and the
telephony report (one row per call attempt). All reports share one preparation of each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardaudit.config import CallConfig
from cardaudit.functions import (
    add_minutes,
    clock_distance,
    default_next_midnight,
    micros_between,
    minutes_between,
    phone_key,
    promised_time,
    strip_prefix,
    whole_seconds_between,
)
from cardaudit.operators.intervals import (
    DAYS, clock_pieces, clock_points, earliest_point_within, first_points_near_clock, interval_pairs,
)
from cardaudit.operators.joins import anti_join, repeated_keys, semi_join
from cardaudit.operators.transforms import (
    drop_trailer,
    filter_conditions,
    filter_elapsed,
    filter_prefix,
    filter_value,
    union_exports,
)
from cardaudit.sources import tables

DEFAULT = CallConfig()

BLOCK_COLUMNS = [
    "op_id",
    "phone",
    "extra_phone",
    "operator",
    "fraud_status",
    "blocked_at",
    "first_handled_at",
    "closed_at",
    "comment",
    "card_mask",
    "amount",
    "merchant",
    "channel",
]


# ---------------------------------------------------------------- preparation


def prepare_blocks(
    block_ops: DataFrame, cfg: CallConfig = DEFAULT, also: Sequence[str] = ()
) -> DataFrame:
    """Key both phone columns and default a missing end of handling.

    ``also`` names columns of the export to keep as they are. A null ``closed_at`` becomes 00:00 of the day after first handling (not +24 hours), and
    stays null when the block was never handled. Everything else passes unchanged.
    """
    return block_ops.select(
        "op_id",
        phone_key("main_phone", cfg.phone_key_len).alias("phone"),
        phone_key("extra_phones", cfg.phone_key_len).alias("extra_phone"),
        "operator",
        "fraud_status",
        "blocked_at",
        "first_handled_at",
        default_next_midnight("closed_at", "first_handled_at").alias("closed_at"),
        "comment",
        "card_mask",
        "amount",
        "merchant",
        "channel",
        *also,
    )


def prepare_calls(call_log: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Drop each file's totals line and routed numbers, strip the extension, key the phone.

    The totals line goes first, per file, so that a later filter cannot expose another last
    line. The routed-number test reads the raw number; null phones stay.
    """
    return direct_calls(drop_trailer(call_log), cfg)


def direct_calls(lines: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """:func:`prepare_calls` for lines that have lost their totals already."""
    return filter_prefix(lines, "phone", cfg.routed_prefix, exclude=True).select(
        "source_file",
        "row_no",
        phone_key("phone", cfg.phone_key_len).alias("phone"),
        strip_prefix("operator", cfg.operator_prefix_len).alias("operator"),
        "started_at",
        "dialing",
        "failed",
        "cancelled",
        "talk_seconds",
        "direction",
    )


def callback_rows(blocks: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Prepared blocks whose comment promises a callback, with the promised hour and minute."""
    hour, minute = promised_time("comment", cfg.callback_time_pos, cfg.callback_time_len)
    return filter_prefix(blocks, "comment", cfg.callback_prefix).select(
        *BLOCK_COLUMNS, hour.alias("promised_hour"), minute.alias("promised_minute")
    )


def first_call_candidates(blocks: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Blocks with the first-call status, with their call deadline (first handling + grace)."""
    return filter_value(blocks, "fraud_status", cfg.first_call_status).withColumn(
        "call_deadline", add_minutes("first_handled_at", cfg.grace_minutes)
    )


def _call_points(calls: DataFrame, keys: list[str]) -> DataFrame:
    return calls.select(*keys, "started_at")


def first_calls_per_operation(
    candidates: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT
) -> DataFrame:
    """Per ``op_id`` of the candidates: the first call covering any of its rows, or null.

    Only operations with a handled row appear (a never-handled row covers nothing).
    """
    return earliest_point_within(
        candidates.select("op_id", "phone", "operator", "blocked_at", "call_deadline"),
        _call_points(calls, ["phone", "operator"]),
        keys=["phone", "operator"],
        lo="blocked_at",
        hi="call_deadline",
        point_at="started_at",
        by=["op_id"],
        out="first_call_at",
    )


def _callback_windows(promises: DataFrame, cfg: CallConfig) -> DataFrame:
    """Clock times at which a call would satisfy each promise (see :func:`clock_pieces`).

    The call must fall between first handling and the (defaulted) closing time, within the
    tolerance of the promised clock minute.
    """
    return clock_pieces(
        promises,
        "promised_hour",
        "promised_minute",
        "first_handled_at",
        "closed_at",
        cfg.callback_tolerance_minutes,
    )


# ---------------------------------------------------------------- reports


def missing_first_calls(blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """``L`` blocks whose operation got no call by the handling operator in time.

    A call covers a block row when phone and operator agree (null equals null) and it starts
    between blocking and first handling plus the grace, both ends inclusive. Failed and
    cancelled attempts count. One covered row clears every row with the same ``op_id``.
    """
    candidates = first_call_candidates(blocks, cfg)
    covered = first_calls_per_operation(candidates, calls, cfg)
    return anti_join(candidates, covered.where(F.col("first_call_at").isNotNull()), ["op_id"])


def first_call_latency(blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Per ``L`` operation: earliest blocking, first covering call and the delay in seconds."""
    candidates = first_call_candidates(blocks, cfg)
    first = first_calls_per_operation(candidates, calls, cfg)
    per_op = candidates.groupBy("op_id").agg(F.min("blocked_at").alias("blocked_at"))
    return per_op.join(first, on="op_id", how="left").withColumn(
        "latency_seconds", whole_seconds_between("blocked_at", "first_call_at")
    )


def first_call_evidence(blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Every (``L`` block row, covering call) pair behind :func:`missing_first_calls`."""
    candidates = first_call_candidates(blocks, cfg).select(
        "op_id", "phone", "operator", "blocked_at", "call_deadline"
    )
    points = calls.select(
        "phone", "operator", "source_file", "row_no", "started_at", "failed", "cancelled"
    )
    return interval_pairs(
        candidates,
        points,
        keys=["phone", "operator"],
        lo="blocked_at",
        hi="call_deadline",
        point_at="started_at",
    )


def missing_callbacks(blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Blocks that promised a callback but got no call near the promised time.

    Any status and any operator count; the call must fall between first handling and the
    (defaulted) closing time and within the tolerance in clock minutes. An unreadable
    promise is always reported. One satisfied row clears every row of its ``op_id``.
    """
    promises = callback_rows(blocks, cfg)
    windows = _callback_windows(promises, cfg)
    first = first_points_near_clock(
        windows, calls, ["phone"], "started_at", ["op_id"], "first_call_at", cfg.callback_tolerance_minutes
    )
    return anti_join(promises, first.where(F.col("first_call_at").isNotNull()), ["op_id"])


def callback_call_evidence(
    blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT
) -> DataFrame:
    """Every (callback promise row, satisfying call) pair behind :func:`missing_callbacks`."""
    promises = callback_rows(blocks, cfg)
    windows = _callback_windows(promises, cfg).select(
        "op_id", "phone", "promised_hour", "promised_minute", *DAYS, "clock_lo", "clock_hi"
    )
    points = calls.select(
        "phone",
        F.col("source_file").alias("call_source_file"),
        F.col("row_no").alias("call_row_no"),
        F.col("operator").alias("call_operator"),
        "started_at",
    )
    pairs = interval_pairs(
        windows,
        clock_points(points, windows, ["phone"], "started_at"),
        keys=["phone", *DAYS],
        lo="clock_lo",
        hi="clock_hi",
        point_at="clock_at",
    )
    return pairs.select(
        "op_id",
        "phone",
        "promised_hour",
        "promised_minute",
        F.col("call_source_file").alias("source_file"),
        F.col("call_row_no").alias("row_no"),
        F.col("call_operator").alias("operator"),
        "started_at",
        clock_distance("started_at", "promised_hour", "promised_minute").alias("clock_distance"),
    )


def callback_first_calls(
    blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT
) -> DataFrame:
    """Per callback promise with a readable time: the first satisfying call and how far off.

    One row per promise row (repeats kept) with ``first_call_at`` (null when no call
    satisfies the promise) and ``clock_distance`` in clock minutes from the promised time.
    The answer follows from the phone, the promised time and the handling times alone, so promise rows
    that agree in these are answered once.
    """
    promises = callback_promises(blocks, cfg).where(
        F.col("promised_hour").isNotNull() & F.col("promised_minute").isNotNull()
    )
    asked = ["phone", "promised_hour", "promised_minute", "first_handled_at", "closed_at"]
    windows = _callback_windows(promises.select(*asked).distinct(), cfg)
    first = first_points_near_clock(
        windows, calls, ["phone"], "started_at", asked, "first_call_at", cfg.callback_tolerance_minutes
    )
    answer = first.select(*[F.col(c).alias(f"__a_{c}") for c in asked], "first_call_at")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__a_{c}")) for c in asked])
    return promises.join(answer, same, "left").select(
        *promises.columns,
        "first_call_at",
        clock_distance("first_call_at", "promised_hour", "promised_minute").alias("clock_distance"),
    )


def callback_promises(blocks: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Every block row that promised a callback, with the promised clock time."""
    return callback_rows(blocks, cfg).select(
        "op_id",
        "phone",
        "operator",
        "fraud_status",
        "first_handled_at",
        "closed_at",
        "comment",
        "promised_hour",
        "promised_minute",
    )


def sla_breaches(blocks: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Blocks of any status first handled more than the limit after blocking.

    Exactly the limit passes; one microsecond more breaches. Never-handled blocks are not
    breaches (they are the first-call report's concern).
    """
    return filter_elapsed(blocks, "blocked_at", "first_handled_at", cfg.sla_minutes)


def cancelled_calls(calls: DataFrame) -> DataFrame:
    """Failed attempts that the operator cancelled: both flags equal 1."""
    return filter_conditions(calls, {"failed": 1, "cancelled": 1})


# ---------------------------------------------------------------- summaries


def operator_call_counts(calls: DataFrame) -> DataFrame:
    """Call volume, failures, cancellations and first/last call time per operator."""
    return calls.groupBy("operator").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("failed") == 1).alias("n_failed"),
        F.count_if((F.col("failed") == 1) & (F.col("cancelled") == 1)).alias("n_cancelled"),
        F.min("started_at").alias("first_call_at"),
        F.max("started_at").alias("last_call_at"),
    )


def operator_sla_summary(blocks: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Handled blocks and SLA breaches per first-handling operator and month of blocking."""
    limit = F.lit(cfg.sla_minutes * 60_000_000)
    handled = blocks.where(F.col("first_handled_at").isNotNull())
    return (
        handled.groupBy("operator", F.trunc(F.to_date("blocked_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_handled"),
            F.count_if(micros_between("blocked_at", "first_handled_at") > limit).alias(
                "n_breaches"
            ),
        )
        .withColumn("breach_share", F.col("n_breaches") / F.col("n_handled"))
    )


def daily_exception_counts(blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Blocks and each call-control exception per calendar day of blocking."""

    def tagged(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.to_date("blocked_at").alias("day"), F.lit(tag).alias("kind"))

    rows = union_exports([
        tagged(blocks, "block"),
        tagged(missing_first_calls(blocks, calls, cfg), "first"),
        tagged(missing_callbacks(blocks, calls, cfg), "callback"),
        tagged(sla_breaches(blocks, cfg), "sla"),
    ])
    counts = rows.groupBy("day").agg(
        F.count_if(F.col("kind") == "block").alias("n_blocks"),
        F.count_if(F.col("kind") == "first").alias("n_missing_first_calls"),
        F.count_if(F.col("kind") == "callback").alias("n_missing_callbacks"),
        F.count_if(F.col("kind") == "sla").alias("n_sla_breaches"),
    )
    return counts.where(F.col("n_blocks") > 0)


def operator_callback_compliance(
    blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT
) -> DataFrame:
    """Per first-handling operator: callbacks promised, unreadable and missed."""
    promises = callback_rows(blocks, cfg).select(
        "operator", F.col("promised_hour").isNull().alias("unparsed"), F.lit("promise").alias("kind")
    )
    missed = missing_callbacks(blocks, calls, cfg).select(
        "operator", F.lit(False).alias("unparsed"), F.lit("missed").alias("kind")
    )
    return promises.unionByName(missed).groupBy("operator").agg(
        F.count_if(F.col("kind") == "promise").alias("n_promises"),
        F.count_if((F.col("kind") == "promise") & F.col("unparsed")).alias("n_unparsed"),
        F.count_if(F.col("kind") == "missed").alias("n_missed"),
    )


def operator_first_call_compliance(
    blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT
) -> DataFrame:
    """Per first-handling operator: blocks that required a first call, and those missing one.

    ``n_missed`` counts the operator's rows in :func:`missing_first_calls`; summed over
    operators it equals that report's row count.
    """
    due = first_call_candidates(blocks, cfg).select("operator", F.lit("due").alias("kind"))
    missed = missing_first_calls(blocks, calls, cfg).select("operator", F.lit("missed").alias("kind"))
    return (
        due.unionByName(missed)
        .groupBy("operator")
        .agg(
            F.count_if(F.col("kind") == "due").alias("n_due"),
            F.count_if(F.col("kind") == "missed").alias("n_missed"),
        )
        .withColumn("missed_share", F.col("n_missed") / F.col("n_due"))
    )


def block_time_anomalies(block_ops: DataFrame) -> DataFrame:
    """Raw block rows with missing or impossible handling times, one row per anomaly shown."""
    fh, closed, blocked = F.col("first_handled_at"), F.col("closed_at"), F.col("blocked_at")
    flags = F.array(
        F.when(fh.isNull(), F.lit("never_handled")),
        F.when(fh < blocked, F.lit("handled_before_block")),
        F.when(closed < fh, F.lit("closed_before_handling")),
    )
    return block_ops.select(
        "op_id",
        "main_phone",
        "operator",
        "blocked_at",
        "first_handled_at",
        "closed_at",
        F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("anomaly"),
    )


def repeated_operation_ids(block_ops: DataFrame, cfg: CallConfig = DEFAULT) -> DataFrame:
    """Operation numbers carried by more than one block row.

    Whole rows are shuffled only for the numbers that repeat.
    """
    whole_row = F.struct(*[F.col(c) for c in block_ops.columns])
    return (
        semi_join(block_ops, repeated_keys(block_ops, "op_id"), ["op_id"]).groupBy("op_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(whole_row).alias("n_distinct_rows"),
            F.count_distinct(phone_key("main_phone", cfg.phone_key_len)).alias("n_phones"),
        )
        .where(F.col("n_rows") > 1)
    )


def heavy_phone_calls(
    call_log: DataFrame, share: float = 0.0075, tracked: int = 10_000, cfg: CallConfig = DEFAULT
) -> DataFrame:
    """Phone keys holding at least ``share`` of all call lines (totals lines excluded), estimated.

    One scan fills a frequent-items sketch of ``tracked`` keys for each file, and the sketches are
    merged, so memory does not grow with the number of phones. Each file's last line, the totals
    line, is taken off its key's count. Null phones count in the total but are never reported.
    """
    keyed = call_log.select("source_file", "row_no", phone_key("phone", cfg.phone_key_len).alias("key"))
    files = keyed.groupBy("source_file").agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k_accumulate(key, {tracked})").alias("sketch"),
        F.max_by(F.struct("key"), "row_no").alias("last"),
    )
    merged = files.agg(
        F.expr("sum(n - 1)").alias("total"), F.collect_list("last.key").alias("last"),
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"),
    )
    most = int(2 / share)
    found = merged.select("total", "last", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
    calls = F.col("count") - F.expr("size(filter(last, key -> key = item))")
    return (
        found.where("item is not null").select(F.col("item").alias("phone_key"), calls.alias("est_calls"), "total")
        .where(F.col("est_calls") >= F.col("total") * F.lit(share)).select("phone_key", "est_calls")
    )


def handling_delay_quantiles(blocks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of handling delay per operator.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across tasks;
    its rank error is at most ``n / accuracy``.
    """
    handled = blocks.where(F.col("first_handled_at").isNotNull()).select(
        "operator", minutes_between("blocked_at", "first_handled_at").alias("delay")
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (
        handled.groupBy("operator")
        .agg(F.count(F.lit(1)).alias("n_handled"), q.alias("__q"))
        .select(
            "operator",
            "n_handled",
            F.col("__q")[0].alias("p50_minutes"),
            F.col("__q")[1].alias("p90_minutes"),
            F.col("__q")[2].alias("p99_minutes"),
        )
    )


# ---------------------------------------------------------------- jobs over landed tables


def load(spark: SparkSession, root: str, cfg: CallConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Prepared blocks and calls from the landed exports under ``root``."""
    return (
        prepare_blocks(tables.block_ops(spark, root), cfg),
        prepare_calls(tables.call_log(spark, root), cfg),
    )


def call_control_reports(
    blocks: DataFrame, calls: DataFrame, cfg: CallConfig = DEFAULT
) -> dict[str, DataFrame]:
    """The four exception reports of the call control, as lazy plans."""
    return {
        "missing_first_calls": missing_first_calls(blocks, calls, cfg),
        "missing_callbacks": missing_callbacks(blocks, calls, cfg),
        "sla_breaches": sla_breaches(blocks, cfg),
        "cancelled_calls": cancelled_calls(calls),
    }
