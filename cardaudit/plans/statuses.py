"""Status control: does each card's current status agree with its CRM record?

The card system's change log is reduced to one current status per card, carrying the
transaction id named by the blocking (warm-card) change; current statuses and CRM records are
then matched on that id and checked against the rule matrix in :mod:`cardaudit.config`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardaudit.config import StatusConfig
from cardaudit.functions import (
    integer_key,
    is_bad_timestamp_text,
    parse_timestamp,
    trailing_id,
    try_parse_timestamp,
)
from cardaudit.operators.joins import anti_join, match_on_key, repeated_keys, semi_join
from cardaudit.operators.transforms import (
    assign_where,
    filter_value,
    latest_per_key,
    latest_with_fill,
    positions_with_next,
    quarantine_keys,
    rule_violations,
)
from cardaudit.plans.sms import prepare_crm
from cardaudit.sources import tables

DEFAULT = StatusConfig()

STATUS_COLUMNS = [
    "source_file",
    "row_no",
    "service",
    "pan",
    "changed_at",
    "old_status",
    "new_status",
    "comment",
]
CURRENT_COLUMNS = [*STATUS_COLUMNS, "utrnno"]
CRM_SIDE = [
    "auth_at",
    "event_user",
    "interaction_user",
    "card_state",
    "fraud_flag",
    "result",
    "masked_pan",
    "phone",
]
TIE_BREAK = ["source_file", "row_no"]


def status_history(status_log: DataFrame, cfg: StatusConfig = DEFAULT) -> DataFrame:
    """Typed change log without auto-locks and without rows lacking a card number.

    ``utrnno`` (text) is the comment's trailing id on warm-card rows, else null.
    """
    kept = filter_value(status_log, "new_status", cfg.auto_locked_status, exclude=True)
    typed = kept.where(F.col("pan").isNotNull()).select(
        "source_file",
        "row_no",
        "service",
        "pan",
        parse_timestamp("changed_at", "changed_at").alias("changed_at"),
        "old_status",
        "new_status",
        "comment",
    )
    warm = F.col("new_status") == F.lit(cfg.warm_status)
    return assign_where(typed, warm, "utrnno", trailing_id("comment", cfg.trailing_id_len))


def current_card_status(status_log: DataFrame, cfg: StatusConfig = DEFAULT) -> DataFrame:
    """One current status per card, with the id inherited one step from the older row."""
    history = status_history(status_log, cfg)
    return latest_with_fill(history, ["pan"], "changed_at", TIE_BREAK, "utrnno").select(
        *CURRENT_COLUMNS
    )


def status_history_with_ids(status_log: DataFrame, cfg: StatusConfig = DEFAULT) -> DataFrame:
    """Each card's history newest first, with the one-step inherited id and its position.

    Numbering does not gather a card's history in one task (see :func:`positions_with_next`).
    """
    history = status_history(status_log, cfg)
    order = [F.col("changed_at").desc_nulls_last(), *[F.col(c).asc() for c in TIE_BREAK]]
    ranked = positions_with_next(history, "pan", order, "utrnno", "position", "__next")
    return ranked.select(
        "source_file",
        "row_no",
        "pan",
        "changed_at",
        "new_status",
        "comment",
        F.coalesce(F.col("utrnno"), F.col("__next")).alias("utrnno"),
        "position",
    )


def latest_status_per_card(status_log: DataFrame) -> DataFrame:
    """The raw newest change of every card, auto-locks included and nothing inherited."""
    typed = status_log.select(
        *[
            try_parse_timestamp(c).alias(c) if c == "changed_at" else F.col(c)
            for c in STATUS_COLUMNS
        ]
    )
    return latest_per_key(typed, ["pan"], "changed_at", TIE_BREAK).select(*STATUS_COLUMNS)


def warm_card_transaction_ids(status_log: DataFrame, cfg: StatusConfig = DEFAULT) -> DataFrame:
    """The transaction id that each warm-card change names at the end of its comment."""
    warm = status_log.where(F.col("new_status") == F.lit(cfg.warm_status))
    text = trailing_id("comment", cfg.trailing_id_len)
    return warm.select(
        "source_file",
        "row_no",
        "pan",
        parse_timestamp("changed_at", "changed_at").alias("changed_at"),
        text.alias("utrnno_text"),
        integer_key(text, cfg.max_id_digits).alias("utrnno"),
    )


def split_current(current: DataFrame, cfg: StatusConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(current rows with a valid id, current rows with a null or malformed id)."""
    return quarantine_keys(current, "utrnno", cfg.max_id_digits)


def _valid_ids(valid: DataFrame, cfg: StatusConfig) -> DataFrame:
    return valid.withColumn("utrnno_id", integer_key("utrnno", cfg.max_id_digits))


def status_crm_pairs(current: DataFrame, crm: DataFrame, cfg: StatusConfig = DEFAULT) -> DataFrame:
    """Every (valid current status, CRM record) pair sharing the transaction id."""
    valid, _ = split_current(current, cfg)
    left = _valid_ids(valid, cfg).select(*STATUS_COLUMNS, F.col("utrnno_id").alias("utrnno"))
    right = crm.where(F.col("utrnno").isNotNull()).select("utrnno", *CRM_SIDE)
    return match_on_key(left, right, "utrnno").select(
        *STATUS_COLUMNS, "utrnno", *CRM_SIDE
    )


def status_mismatches(current: DataFrame, crm: DataFrame, cfg: StatusConfig = DEFAULT) -> DataFrame:
    """Pairs whose CRM card state or fraud flag breaks the rule of the current status."""
    pairs = status_crm_pairs(current, crm, cfg)
    return rule_violations(pairs, "new_status", cfg.rules, "card_state", "fraud_flag")


def status_log_only(current: DataFrame, crm: DataFrame, cfg: StatusConfig = DEFAULT) -> DataFrame:
    """Valid current statuses whose id no CRM record carries."""
    valid, _ = split_current(current, cfg)
    keyed = _valid_ids(valid, cfg)
    ids = crm.where(F.col("utrnno").isNotNull()).select("utrnno")
    return anti_join(keyed, ids, ["utrnno_id"], ["utrnno"], null_safe=False).select(
        *CURRENT_COLUMNS
    )


def crm_only(current: DataFrame, crm: DataFrame, cfg: StatusConfig = DEFAULT) -> DataFrame:
    """CRM records whose id is on no valid current status; null ids are always included."""
    valid, _ = split_current(current, cfg)
    ids = _valid_ids(valid, cfg).select("utrnno_id")
    return anti_join(crm, ids, ["utrnno"], ["utrnno_id"], null_safe=False)


def invalid_status_keys(current: DataFrame, cfg: StatusConfig = DEFAULT) -> DataFrame:
    """Current statuses with a null or malformed id, set aside from matching."""
    _, rejected = split_current(current, cfg)
    return rejected


def repeated_crm_transactions(crm_events: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one CRM row.

    Whole rows are shuffled only for the ids that repeat.
    """
    whole_row = F.struct(*[F.col(c) for c in crm_events.columns])
    named = crm_events.where(F.col("utrnno").isNotNull())
    return (
        semi_join(named, repeated_keys(named, "utrnno"), ["utrnno"])
        .groupBy("utrnno")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(whole_row).alias("n_distinct_rows"),
            F.count_distinct("card_state").alias("n_card_states"),
        )
        .where(F.col("n_rows") > 1)
    )


def time_format_violations(crm_events: DataFrame, status_log: DataFrame) -> DataFrame:
    """Every time text in the CRM and status exports that does not parse."""
    crm_bad = crm_events.where(is_bad_timestamp_text("auth_time")).select(
        F.lit("crm_events").alias("table_name"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("bigint").alias("row_no"),
        "utrnno",
        F.col("auth_time").alias("value"),
    )
    status_bad = status_log.where(is_bad_timestamp_text("changed_at")).select(
        F.lit("card_status_log").alias("table_name"),
        "source_file",
        "row_no",
        F.lit(None).cast("bigint").alias("utrnno"),
        F.col("changed_at").alias("value"),
    )
    return crm_bad.unionByName(status_bad)


def daily_distinct_cards(status_log: DataFrame) -> DataFrame:
    """Status changes and distinct cards per calendar day.

    The distinct count is estimated by a HyperLogLog sketch of 65,536 registers for each day, which
    tasks fill on their own and merge. It is practically exact for small days.
    """
    days = status_log.where(F.col("pan").isNotNull()).select(
        F.to_date(try_parse_timestamp("changed_at")).alias("day"), "pan"
    )
    return (
        days.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_changes"), F.hll_sketch_estimate(F.hll_sketch_agg("pan", 16)).alias("est_cards"))
    )


def load(spark: SparkSession, root: str, cfg: StatusConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Current card statuses and prepared CRM rows from the landed exports under ``root``."""
    current = current_card_status(tables.card_status_log(spark, root), cfg)
    crm = prepare_crm(tables.crm_events(spark, root))
    return current, crm


def status_control_reports(
    current: DataFrame, crm: DataFrame, cfg: StatusConfig = DEFAULT
) -> dict[str, DataFrame]:
    """The four reports of the status control, as lazy plans over one preparation."""
    return {
        "status_mismatches": status_mismatches(current, crm, cfg),
        "status_log_only": status_log_only(current, crm, cfg),
        "crm_only": crm_only(current, crm, cfg),
        "invalid_status_keys": invalid_status_keys(current, cfg),
    }
