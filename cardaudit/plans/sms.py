"""SMS control: does each non-fraud card block have an SMS notice, and each SMS a CRM record?

Inputs are the SMS gateway exports and the CRM export of handled card events. Messages and
CRM rows are matched on the phone key alone; the card digits and time read from the message
text are reported, and checked separately by :func:`sms_card_mismatch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardaudit.config import SmsConfig
from cardaudit.functions import (
    card_fragment,
    complete_year,
    extract_datetime_text,
    first_digit_run,
    has_datetime_text,
    is_bad_timestamp_text,
    merge_alternatives,
    parse_sms_time,
    parse_timestamp,
    phone_key,
)
from cardaudit.operators.joins import anti_join, combine_exceptions, unmatched_both_ways
from cardaudit.operators.summary import compare_counts
from cardaudit.operators.transforms import drop_columns, filter_conditions, tag_rows
from cardaudit.sources import tables

DEFAULT = SmsConfig()

DISCREPANCY_COLUMNS = [
    ("phone", "string"),
    ("card_fragment", "string"),
    ("auth_at", "timestamp_ntz"),
    ("event_user", "string"),
    ("interaction_user", "string"),
    ("card_state", "string"),
    ("fraud_flag", "string"),
    ("result", "string"),
    ("masked_pan", "string"),
    ("utrnno", "bigint"),
    ("source_file", "string"),
    ("row_no", "bigint"),
    ("text", "string"),
    ("sent_at", "timestamp_ntz"),
    ("reason", "string"),
]


def prepare_crm(crm_events: DataFrame) -> DataFrame:
    """Drop the unused event columns and parse the transaction's authorisation time.

    ``auth_time`` is read day-first dotted or ISO. Any other non-null text stops the job. The
    check is a filter, so it holds even when a later step does not use the time, and it also
    guards the columns that later filters test: otherwise the scan could skip the bad row's file.
    """
    bad = is_bad_timestamp_text("auth_time")
    fail = F.raise_error(F.concat(F.lit("unparseable auth_time: "), F.col("auth_time")))
    checked = crm_events.where(F.when(bad, fail).otherwise(F.lit(True)).cast("boolean"))
    checked = checked.withColumns({
        name: F.when(bad, fail.cast(checked.schema[name].dataType)).otherwise(F.col(name))
        for name in ("card_state", "fraud_flag", "result", "utrnno", "phone")
    })
    kept = drop_columns(checked, ["event_type", "has_note", "event_time", "interaction_time"])
    return kept.select(
        parse_timestamp("auth_time", "auth_time").alias("auth_at"),
        "event_user",
        "interaction_user",
        "card_state",
        "fraud_flag",
        "result",
        "masked_pan",
        "phone",
        "utrnno",
    )


def prepare_sms(sms_log: DataFrame, cfg: SmsConfig = DEFAULT) -> DataFrame:
    """Key the phone and read the card digits and operation time from the message text.

    The card fragment is the first run of digits. The time is the leftmost
    ``dd.MM.yyyy HH:mm:ss`` or ``dd.MM HH:mm:ss`` (any single white-space separator, the
    short form taking the configured year); an impossible date or time there gives null.
    """
    full, short = extract_datetime_text("text")
    sent_at = parse_sms_time(merge_alternatives(full, complete_year(short, cfg.default_year)))
    return sms_log.select(
        "source_file",
        "row_no",
        phone_key("phone", cfg.phone_key_len).alias("phone"),
        "text",
        first_digit_run("text").alias("card_fragment"),
        sent_at.alias("sent_at"),
    )


def sms_due(crm: DataFrame, cfg: SmsConfig = DEFAULT) -> DataFrame:
    """CRM rows that require an SMS: blocked card, no fraud, and not exempt for want of a phone.

    All comparisons are exact. A null result is not exempt.
    """
    due = filter_conditions(
        crm,
        {"card_state": cfg.blocked_state, "fraud_flag": cfg.no_fraud_flag},
        not_in=("result", list(cfg.exempt_results)),
    )
    return due.select(
        "auth_at",
        "event_user",
        "interaction_user",
        "card_state",
        "fraud_flag",
        "result",
        "masked_pan",
        card_fragment("masked_pan").alias("card_fragment"),
        phone_key("phone", cfg.phone_key_len).alias("phone"),
        "utrnno",
    )


def discrepancy_shape(df: DataFrame, reason: str) -> DataFrame:
    """Label rows with ``reason`` and give them the discrepancy table's columns."""
    df = tag_rows(df, reason, "reason")
    have = set(df.columns)
    cols = []
    for name, dtype in DISCREPANCY_COLUMNS:
        if name in have:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def sms_not_sent(sms: DataFrame, due: DataFrame, cfg: SmsConfig = DEFAULT) -> DataFrame:
    """Due CRM rows whose phone received no message (null phones match each other)."""
    return discrepancy_shape(anti_join(due, sms, ["phone"]), cfg.reason_not_sent)


def sms_not_in_crm(sms: DataFrame, due: DataFrame, cfg: SmsConfig = DEFAULT) -> DataFrame:
    """Messages whose phone has no due CRM row; CRM rows that are not due do not count."""
    return discrepancy_shape(anti_join(sms, due, ["phone"]), cfg.reason_not_in_crm)


def sms_discrepancies(sms: DataFrame, due: DataFrame, cfg: SmsConfig = DEFAULT) -> DataFrame:
    """Both kinds of SMS exception in one table; nothing is paired or merged."""
    not_sent, not_in_crm = unmatched_both_ways(due, sms, ["phone"])
    return combine_exceptions(
        discrepancy_shape(not_sent, cfg.reason_not_sent),
        discrepancy_shape(not_in_crm, cfg.reason_not_in_crm),
    )


def sms_count_check(sms_log: DataFrame, due: DataFrame) -> DataFrame:
    """One row: messages sent, CRM rows due, and whether the two counts agree."""
    return compare_counts(sms_log, due, "n_sms", "n_due", "counts_match")


def sms_card_mismatch(sms: DataFrame, due: DataFrame) -> DataFrame:
    """(message, due row) pairs with equal non-null phones whose card digits differ.

    A null fragment on either side counts as a difference.
    """
    msgs = sms.where(F.col("phone").isNotNull()).select(
        "phone", "source_file", "row_no", F.col("card_fragment").alias("sms_fragment")
    )
    rows = due.where(F.col("phone").isNotNull()).select(
        F.col("phone").alias("__due_phone"), "utrnno", F.col("card_fragment").alias("crm_fragment")
    )
    same = F.coalesce(F.col("sms_fragment") == F.col("crm_fragment"), F.lit(False))
    return msgs.join(rows, (F.col("phone") == F.col("__due_phone")) & ~same, "inner").select(
        "phone", "source_file", "row_no", "sms_fragment", "utrnno", "crm_fragment"
    )


def sms_unparsed_times(sms: DataFrame) -> DataFrame:
    """Messages without a readable operation time, and whether any date text was present."""
    return sms.where(F.col("sent_at").isNull()).select(
        "source_file", "row_no", "phone", "text", has_datetime_text("text").alias("has_date_text")
    )


def sms_repeats(sms_log: DataFrame) -> DataFrame:
    """Messages (same creation time, phone, text and state) exported on more than one row."""
    return (
        sms_log.groupBy("created", "phone", "text", "delivery")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            F.min("source_file").alias("first_file"),
        )
        .where(F.col("n_rows") > 1)
    )


def sms_delivery_summary(sms_log: DataFrame, cfg: SmsConfig = DEFAULT) -> DataFrame:
    """Messages per day of creation and delivery state, for monitoring the SMS gateway.

    ``day`` is the date of ``created`` (``dd.MM.yyyy HH:mm``; unreadable text gives a null
    day, kept as its own row). ``n_rows`` counts export lines, ``n_messages`` distinct
    messages (creation time, phone, text and state, null equal to null) and ``n_phones``
    distinct non-null phone keys.
    """
    created = F.col("created")
    day = F.when(
        created.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}$"),
        F.concat(F.substring(created, 7, 4), F.lit("-"), F.substring(created, 4, 2), F.lit("-"),
                 F.substring(created, 1, 2)).try_cast("date"),
    )
    message = F.struct("created", "phone", "text", "delivery")
    return sms_log.groupBy(day.alias("day"), "delivery").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(message).alias("n_messages"),
        F.count_distinct(phone_key("phone", cfg.phone_key_len)).alias("n_phones"),
    )


def load(spark: SparkSession, root: str, cfg: SmsConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Prepared messages and due CRM rows from the landed exports under ``root``."""
    sms = prepare_sms(tables.sms_log(spark, root), cfg)
    due = sms_due(prepare_crm(tables.crm_events(spark, root)), cfg)
    return sms, due


def sms_control_reports(
    sms_log: DataFrame, sms: DataFrame, due: DataFrame, cfg: SmsConfig = DEFAULT
) -> dict[str, DataFrame]:
    """The four outputs of the SMS control, as lazy plans."""
    return {
        "sms_not_sent": sms_not_sent(sms, due, cfg),
        "sms_not_in_crm": sms_not_in_crm(sms, due, cfg),
        "sms_discrepancies": sms_discrepancies(sms, due, cfg),
        "sms_count_check": sms_count_check(sms_log, due),
    }
