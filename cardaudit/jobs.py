"""Ready-to-run jobs over a folder of landed exports.

Each function takes a session and the folder holding ``block_ops``, ``call_log``,
``sms_log``, ``crm_events`` and ``card_status_log`` (Parquet, read with declared schemas) and
returns a lazy DataFrame. The three whole controls also save their reports in a new
run folder below ``output_root`` or, by default, below the cluster's shared checkpoint folder
(see :mod:`cardaudit.sources.reports`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardaudit.operators.summary import report_summary
from cardaudit.operators.transforms import union_exports
from cardaudit.plans import archive
from cardaudit.plans import arrivals as AR
from cardaudit.plans import calls as C
from cardaudit.plans import followup as FU
from cardaudit.plans import profiles as P
from cardaudit.plans import sms as S
from cardaudit.plans import statuses as ST
from cardaudit.session import fresh_dir, work_dir, work_root
from cardaudit.sources import tables
from cardaudit.sources.delimited import write_delimited
from cardaudit.sources.landing import land_exports
from cardaudit.sources.reports import mark_complete, new_run_id, run_dir, write_reports

# ------------------------------------------------------------------ call control


def prepare_blocks(spark: SparkSession, root: str) -> DataFrame:
    return C.prepare_blocks(tables.block_ops(spark, root))


def prepare_calls(spark: SparkSession, root: str) -> DataFrame:
    return C.prepare_calls(tables.call_log(spark, root))


def missing_first_calls(spark: SparkSession, root: str) -> DataFrame:
    return C.missing_first_calls(*C.load(spark, root))


def missing_callbacks(spark: SparkSession, root: str) -> DataFrame:
    return C.missing_callbacks(*C.load(spark, root))


def sla_breaches(spark: SparkSession, root: str) -> DataFrame:
    return C.sla_breaches(prepare_blocks(spark, root))


def cancelled_calls(spark: SparkSession, root: str) -> DataFrame:
    return C.cancelled_calls(prepare_calls(spark, root))


def callback_promises(spark: SparkSession, root: str) -> DataFrame:
    return C.callback_promises(prepare_blocks(spark, root))


def callback_first_calls(spark: SparkSession, root: str) -> DataFrame:
    return C.callback_first_calls(*C.load(spark, root))


def first_call_evidence(spark: SparkSession, root: str) -> DataFrame:
    return C.first_call_evidence(*C.load(spark, root))


def callback_call_evidence(spark: SparkSession, root: str) -> DataFrame:
    return C.callback_call_evidence(*C.load(spark, root))


def first_call_latency(spark: SparkSession, root: str) -> DataFrame:
    return C.first_call_latency(*C.load(spark, root))


def daily_exception_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.daily_exception_counts(*C.load(spark, root))


def operator_sla_summary(spark: SparkSession, root: str) -> DataFrame:
    return C.operator_sla_summary(prepare_blocks(spark, root))


def operator_callback_compliance(spark: SparkSession, root: str) -> DataFrame:
    return C.operator_callback_compliance(*C.load(spark, root))


def operator_first_call_compliance(spark: SparkSession, root: str) -> DataFrame:
    return C.operator_first_call_compliance(*C.load(spark, root))


def operator_call_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.operator_call_counts(prepare_calls(spark, root))


def block_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return C.block_time_anomalies(tables.block_ops(spark, root))


def repeated_operation_ids(spark: SparkSession, root: str) -> DataFrame:
    return C.repeated_operation_ids(tables.block_ops(spark, root))


def approx_phone_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return C.heavy_phone_calls(tables.call_log(spark, root))


def approx_handling_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return C.handling_delay_quantiles(prepare_blocks(spark, root))


def call_control(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Run the call control: save its four reports in a new run folder, return their verdicts."""
    out = output_root or work_dir(spark, "call_control")
    blocks, calls = C.load(spark, root)
    run_id = new_run_id()
    saved = write_reports(spark, C.call_control_reports(blocks, calls), out, run_id=run_id)
    mark_complete(spark, run_dir(out, run_id))
    return report_summary(saved)


# ------------------------------------------------------------------ SMS control


def prepare_crm(spark: SparkSession, root: str) -> DataFrame:
    return S.prepare_crm(tables.crm_events(spark, root))


def prepare_sms(spark: SparkSession, root: str) -> DataFrame:
    return S.prepare_sms(tables.sms_log(spark, root))


def sms_due(spark: SparkSession, root: str) -> DataFrame:
    return S.sms_due(prepare_crm(spark, root))


def sms_not_sent(spark: SparkSession, root: str) -> DataFrame:
    return S.sms_not_sent(*S.load(spark, root))


def sms_not_in_crm(spark: SparkSession, root: str) -> DataFrame:
    return S.sms_not_in_crm(*S.load(spark, root))


def sms_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    return S.sms_discrepancies(*S.load(spark, root))


def sms_count_check(spark: SparkSession, root: str) -> DataFrame:
    return S.sms_count_check(tables.sms_log(spark, root), sms_due(spark, root))


def sms_card_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return S.sms_card_mismatch(*S.load(spark, root))


def sms_unparsed_times(spark: SparkSession, root: str) -> DataFrame:
    return S.sms_unparsed_times(prepare_sms(spark, root))


def sms_repeats(spark: SparkSession, root: str) -> DataFrame:
    return S.sms_repeats(tables.sms_log(spark, root))


def sms_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.sms_delivery_summary(tables.sms_log(spark, root))


def sms_control(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Run the SMS control: save the discrepancy file and count verdict, return verdicts.

    The two exception reports are saved first; ``sms_discrepancies`` is then written from the
    saved reports as comma-separated windows-1251 text with a header, so neither anti-join
    runs twice. ``sms_count_check`` is saved beside it. Each run writes a new run folder.
    """
    out = (output_root or work_dir(spark, "sms_control")).rstrip("/")
    sms_log = tables.sms_log(spark, root)
    sms, due = S.load(spark, root)
    reports = S.sms_control_reports(sms_log, sms, due)
    run_id = new_run_id()
    saved = write_reports(
        spark,
        {k: reports[k] for k in ("sms_not_sent", "sms_not_in_crm", "sms_count_check")},
        out,
        run_id=run_id,
    )
    discrepancies = saved["sms_not_sent"].unionByName(saved["sms_not_in_crm"])
    write_delimited(discrepancies, f"{run_dir(out, run_id)}/sms_discrepancies")
    mark_complete(spark, run_dir(out, run_id))
    return report_summary({k: saved[k] for k in ("sms_not_sent", "sms_not_in_crm")})


# ------------------------------------------------------------------ status control


def current_card_status(spark: SparkSession, root: str) -> DataFrame:
    return ST.current_card_status(tables.card_status_log(spark, root))


def status_history_with_ids(spark: SparkSession, root: str) -> DataFrame:
    return ST.status_history_with_ids(tables.card_status_log(spark, root))


def latest_status_per_card(spark: SparkSession, root: str) -> DataFrame:
    return ST.latest_status_per_card(tables.card_status_log(spark, root))


def warm_card_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return ST.warm_card_transaction_ids(tables.card_status_log(spark, root))


def status_crm_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ST.status_crm_pairs(*ST.load(spark, root))


def status_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return ST.status_mismatches(*ST.load(spark, root))


def status_log_only(spark: SparkSession, root: str) -> DataFrame:
    return ST.status_log_only(*ST.load(spark, root))


def crm_only(spark: SparkSession, root: str) -> DataFrame:
    return ST.crm_only(*ST.load(spark, root))


def invalid_status_keys(spark: SparkSession, root: str) -> DataFrame:
    return ST.invalid_status_keys(current_card_status(spark, root))


def repeated_crm_transactions(spark: SparkSession, root: str) -> DataFrame:
    return ST.repeated_crm_transactions(tables.crm_events(spark, root))


def time_format_violations(spark: SparkSession, root: str) -> DataFrame:
    return ST.time_format_violations(
        tables.crm_events(spark, root), tables.card_status_log(spark, root)
    )


def approx_daily_distinct_cards(spark: SparkSession, root: str) -> DataFrame:
    return ST.daily_distinct_cards(tables.card_status_log(spark, root))


def status_control(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Run the status control: save its four reports (bad ids included), return verdicts."""
    out = output_root or work_dir(spark, "status_control")
    current, crm = ST.load(spark, root)
    # All four reports start from the current statuses: reduce the history once, into the
    # shared checkpoint folder.
    work_root(spark)
    current = current.checkpoint(eager=True)
    run_id = new_run_id()
    saved = write_reports(spark, ST.status_control_reports(current, crm), out, run_id=run_id)
    mark_complete(spark, run_dir(out, run_id))
    return report_summary(saved)


def card_history_archive(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Archive the whole card status log in one order and return it with each row's position.

    :func:`cardaudit.plans.archive.card_history` then looks up one card without reading the rest.
    """
    out = output_root or work_dir(spark, "card_history_archive")
    archive.save_archive(spark, tables.card_status_log(spark, root), out)
    return archive.read_archive(spark, out)


# ------------------------------------------------------------------ whole job from export files


def controls_from_exports(
    spark: SparkSession, files: dict[str, list[str] | str], output_root: str | None = None
) -> DataFrame:
    """Land all five kinds of export file, run the three controls on them and return all verdicts.

    ``files`` maps each table's name to its export files (see :func:`land_exports`). The tables go to
    a new work folder, the reports below ``output_root`` by control.
    """
    root = land_exports(spark, files, fresh_dir(spark, "landed"))
    verdicts = []
    for control in (call_control, sms_control, status_control):
        name = control.__name__
        out = f"{output_root.rstrip('/')}/{name}" if output_root else None
        verdicts.append(control(spark, root, out).select(F.lit(name).alias("control"), "*"))
    return union_exports(verdicts)


# ------------------------------------------------------------------ follow-up


def call_totals_check(spark: SparkSession, root: str) -> DataFrame:
    return FU.call_totals_check(tables.call_log(spark, root))


def callback_latency_by_operator(spark: SparkSession, root: str) -> DataFrame:
    return FU.callback_latency_by_operator(*C.load(spark, root))


def missing_first_call_review(spark: SparkSession, root: str) -> DataFrame:
    return FU.missing_first_call_review(tables.block_ops(spark, root), tables.call_log(spark, root))


def first_call_exception_register(spark: SparkSession, root: str) -> DataFrame:
    return FU.first_call_exception_register(tables.block_ops(spark, root), tables.call_log(spark, root))


def sms_due_evidence(spark: SparkSession, root: str) -> DataFrame:
    return FU.sms_due_evidence(*S.load(spark, root))


def card_block_latency(spark: SparkSession, root: str) -> DataFrame:
    return FU.card_block_latency(prepare_crm(spark, root), warm_card_transaction_ids(spark, root))


def crm_user_scorecard(spark: SparkSession, root: str) -> DataFrame:
    current, crm = ST.load(spark, root)
    sms, due = S.load(spark, root)
    return FU.crm_user_scorecard(
        crm, due, S.sms_not_sent(sms, due), ST.status_mismatches(current, crm), ST.crm_only(current, crm)
    )


def client_case_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Timeline of every client with a missing call, callback or SMS or a late handling."""
    blocks, calls = C.load(spark, root)
    reports = [
        C.missing_first_calls(blocks, calls), C.missing_callbacks(blocks, calls), C.sla_breaches(blocks),
        S.sms_not_sent(*S.load(spark, root)),
    ]
    return FU.client_case_timeline(
        union_exports([report.select("phone") for report in reports]), blocks, calls,
        tables.sms_log(spark, root), tables.crm_events(spark, root), tables.card_status_log(spark, root),
        warm_card_transaction_ids(spark, root),
    )


# ------------------------------------------------------------------ profiles


def late_call_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return AR.late_call_arrivals(tables.call_log(spark, root))


def late_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return AR.late_status_changes(tables.card_status_log(spark, root))


def phone_activity(spark: SparkSession, root: str) -> DataFrame:
    return P.phone_activity(
        tables.block_ops(spark, root),
        tables.call_log(spark, root),
        tables.sms_log(spark, root),
        tables.crm_events(spark, root),
    )

