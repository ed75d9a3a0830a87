"""Hand-made cases for the three controls: boundaries, nulls, ties and repeated keys."""

from __future__ import annotations

import datetime as dt

import pytest

from cardaudit.plans import calls as C
from cardaudit.plans import sms as S
from cardaudit.plans import statuses as ST
from tests import golden


@pytest.fixture(scope="module")
def prepared(spark):
    return C.prepare_blocks(golden.blocks(spark)), C.prepare_calls(golden.calls(spark))


def ops(df) -> list[str]:
    return sorted(r.op_id for r in df.select("op_id").collect())


def test_prepare_calls_drops_each_files_totals_and_routed_numbers(prepared):
    _, calls = prepared
    rows = {(r.source_file, r.row_no): r for r in calls.collect()}
    assert len(rows) == 10
    assert ("calls_w1.xlsx", 11) not in rows and ("calls_w2.xlsx", 2) not in rows
    assert ("calls_w1.xlsx", 8) not in rows
    assert rows[("calls_w1.xlsx", 1)].operator == "A"
    assert rows[("calls_w1.xlsx", 1)].phone == "9000000001"
    assert rows[("calls_w1.xlsx", 10)].phone is None


def test_prepare_blocks_defaults_closing_to_next_midnight(prepared):
    blocks, _ = prepared
    by_op = {r.op_id: r for r in blocks.collect() if r.phone != "9000000010"}
    assert by_op["5"].closed_at == dt.datetime(2023, 3, 2)
    assert by_op["11"].closed_at == golden.t("14:00:00")
    assert by_op["4"].closed_at is None
    assert by_op["1"].phone == "9000000001"


def test_missing_first_calls(prepared):
    assert ops(C.missing_first_calls(*prepared)) == ["2", "3", "4", "9"]


def test_missing_callbacks(prepared):
    assert ops(C.missing_callbacks(*prepared)) == ["11", "6", "7", "8"]


def test_sla_breaches_exact_limit_passes(prepared):
    assert ops(C.sla_breaches(prepared[0])) == ["2"]


def test_cancelled_calls(prepared):
    rows = C.cancelled_calls(prepared[1]).collect()
    assert [(r.source_file, r.row_no) for r in rows] == [("calls_w1.xlsx", 1)]


def test_first_call_evidence_agrees_with_report(prepared):
    evidence = set(ops(C.first_call_evidence(*prepared)))
    candidates = {r.op_id for r in prepared[0].where("fraud_status = 'L'").collect()}
    missing = set(ops(C.missing_first_calls(*prepared)))
    assert evidence == candidates - missing == {"1", "12"}


def test_callback_evidence_clock_distance(prepared):
    rows = C.callback_call_evidence(*prepared).collect()
    assert [(r.op_id, r.clock_distance, r.operator) for r in rows] == [("5", 10, "B")]


def test_first_call_latency(prepared):
    rows = {r.op_id: r for r in C.first_call_latency(*prepared).collect()}
    assert rows["1"].latency_seconds == 3600 and rows["1"].first_call_at == golden.t("11:00:00")
    assert rows["12"].latency_seconds == 600
    assert rows["2"].first_call_at is None and rows["2"].latency_seconds is None


def test_more_grace_never_adds_rows(prepared):
    base = set(ops(C.missing_first_calls(*prepared)))
    wider = set(ops(C.missing_first_calls(*prepared, C.CallConfig(grace_minutes=60))))
    assert wider <= base and wider == {"3", "4", "9"}


@pytest.fixture(scope="module")
def sms_inputs(spark):
    sms = S.prepare_sms(golden.sms_log(spark))
    due = S.sms_due(S.prepare_crm(golden.crm_events(spark)))
    return sms, due


def test_prepare_sms_reads_card_and_time(sms_inputs):
    rows = {r.row_no: r for r in sms_inputs[0].collect()}
    assert (rows[1].card_fragment, rows[1].sent_at) == ("1111", dt.datetime(2023, 3, 5, 10))
    assert (rows[2].card_fragment, rows[2].sent_at) == ("3333", dt.datetime(2023, 3, 6, 11))
    assert (rows[3].card_fragment, rows[3].sent_at) == (None, None)
    assert (rows[4].card_fragment, rows[4].sent_at) == ("31", None)


def test_sms_reports(sms_inputs):
    sms, due = sms_inputs
    not_sent = S.sms_not_sent(sms, due).collect()
    assert [(r.phone, r.reason, r.text) for r in not_sent] == [("9000000002", "Нет SMS", None)]
    not_in_crm = sorted(r.row_no for r in S.sms_not_in_crm(sms, due).collect())
    assert not_in_crm == [2, 3]
    assert S.sms_discrepancies(sms, due).count() == 3


def test_sms_count_check(spark, sms_inputs):
    row = S.sms_count_check(golden.sms_log(spark), sms_inputs[1]).collect()[0]
    assert (row.n_sms, row.n_due, row.counts_match) == (5, 5, True)


def test_sms_card_mismatch(sms_inputs):
    rows = S.sms_card_mismatch(*sms_inputs).collect()
    assert [(r.row_no, r.sms_fragment, r.crm_fragment) for r in rows] == [(1, "1111", "1112")]


def test_sms_unparsed_times(sms_inputs):
    rows = {r.row_no: r.has_date_text for r in S.sms_unparsed_times(sms_inputs[0]).collect()}
    assert rows == {3: False, 4: True}


def test_bad_auth_time_fails_the_job(spark):
    crm = golden.crm_events(spark).limit(1).selectExpr(
        "event_type", "has_note", "event_time", "interaction_time",
        "'31.02.2023 10:00:00' AS auth_time", "event_user", "interaction_user", "card_state",
        "fraud_flag", "result", "masked_pan", "phone", "utrnno",
    )
    with pytest.raises(Exception, match="unparseable auth_time"):
        S.sms_due(S.prepare_crm(crm)).count()


@pytest.fixture(scope="module")
def status_inputs(spark):
    current = ST.current_card_status(golden.status_log(spark))
    crm = S.prepare_crm(golden.status_crm(spark))
    return current, crm


def test_current_card_status(status_inputs):
    rows = {r.pan: (r.row_no, r.utrnno) for r in status_inputs[0].collect()}
    assert rows == {
        "A": (3, "10000000001"),
        "B": (4, "10000000002"),
        "C": (7, None),
        "D": (8, "10000000004"),
        "E": (10, "ab123456789"),
        "F": (13, "10000000007"),
        "G": (14, "0000000008 "),
    }


def test_status_reports(status_inputs):
    reports = ST.status_control_reports(*status_inputs)
    assert sorted(r.pan for r in reports["status_mismatches"].collect()) == ["B", "F"]
    assert [r.pan for r in reports["status_log_only"].collect()] == ["D"]
    assert sorted(r.pan for r in reports["invalid_status_keys"].collect()) == ["C", "E"]
    crm_only = sorted((r.utrnno or 0) for r in reports["crm_only"].collect())
    assert crm_only == [0, 10000000003, 10000000005]


def test_history_positions_and_fill(spark):
    rows = ST.status_history_with_ids(golden.status_log(spark)).where("pan = 'C'").collect()
    assert [(r.position, r.row_no, r.utrnno) for r in sorted(rows, key=lambda r: r.position)] == [
        (1, 7, None),
        (2, 6, "10000000003"),
        (3, 5, "10000000003"),
    ]


def test_late_rows_use_the_files_main_week(spark):
    from cardaudit.plans.arrivals import late_rows

    def c(file, row, day):
        return (file, row, dt.datetime(2023, 3, day, 12, 0))

    rows = [c("w10", 1, 6), c("w10", 2, 7), c("w10", 3, 8), c("w10", 4, 1), c("w10", 5, 19),
            c("w11", 1, 13), c("w11", 2, 14), c("w11", 3, 7)]
    df = spark.createDataFrame(rows, "source_file string, row_no int, at timestamp_ntz")
    got = sorted((r.source_file, r.row_no, r.weeks_late) for r in late_rows(df, "source_file", "at").collect())
    # 2023-03-06 is a Monday: w10's main week starts then, so 1 March is one week early, and
    # w11's main week starts 13 March, so 7 March is one week early. 19 March is not late.
    assert got == [("w10", 4, 1), ("w11", 3, 1)]
