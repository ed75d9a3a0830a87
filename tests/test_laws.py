"""Laws that tie reports together, checked on the sf0.01 tables, and approximate results
checked against exact answers within their allowed error."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardaudit import jobs
from cardaudit.plans import calls as C
from cardaudit.plans import sms as S
from cardaudit.plans import statuses as ST
from cardaudit.functions import minutes_between, phone_key
from cardaudit.operators.transforms import drop_trailer
from cardaudit.sources import tables


def test_first_call_evidence_and_latency_agree_with_report(spark, sf001):
    blocks, calls = C.load(spark, sf001)
    missing = {r.op_id for r in C.missing_first_calls(blocks, calls).select("op_id").distinct().collect()}
    evidence = {r.op_id for r in C.first_call_evidence(blocks, calls).select("op_id").distinct().collect()}
    candidates = {r.op_id for r in C.first_call_candidates(blocks).select("op_id").distinct().collect()}
    assert evidence == candidates - missing
    latency = C.first_call_latency(blocks, calls)
    assert {r.op_id for r in latency.where("first_call_at IS NULL").collect()} == missing
    assert latency.where("latency_seconds < 0").count() == 0


def test_more_grace_and_limit_never_add_rows(spark, sf001):
    blocks, calls = C.load(spark, sf001)
    base = C.missing_first_calls(blocks, calls).count()
    assert C.missing_first_calls(blocks, calls, C.CallConfig(grace_minutes=90)).count() <= base
    assert C.sla_breaches(blocks, C.CallConfig(sla_minutes=45)).count() <= C.sla_breaches(blocks).count()


def test_daily_and_operator_summaries_add_up(spark, sf001):
    blocks, calls = C.load(spark, sf001)
    daily = C.daily_exception_counts(blocks, calls).agg(
        *[F.sum(c).alias(c) for c in ("n_blocks", "n_missing_first_calls", "n_missing_callbacks", "n_sla_breaches")]
    ).first()
    assert daily.n_blocks == blocks.count()
    assert daily.n_missing_first_calls == C.missing_first_calls(blocks, calls).count()
    assert daily.n_missing_callbacks == C.missing_callbacks(blocks, calls).count()
    assert daily.n_sla_breaches == C.sla_breaches(blocks).count()
    sla = C.operator_sla_summary(blocks).agg(F.sum("n_breaches")).first()[0]
    assert sla == C.sla_breaches(blocks).count()
    cb = C.operator_callback_compliance(blocks, calls)
    assert cb.agg(F.sum("n_missed")).first()[0] == C.missing_callbacks(blocks, calls).count()
    assert cb.where("n_unparsed > n_missed OR n_missed > n_promises").count() == 0


def test_sms_discrepancies_are_both_reports(spark, sf001):
    sms, due = S.load(spark, sf001)
    total = S.sms_discrepancies(sms, due).count()
    assert total == S.sms_not_sent(sms, due).count() + S.sms_not_in_crm(sms, due).count()
    assert S.sms_discrepancies(sms, due).where(~F.col("reason").isin("Нет SMS", "Нет в CRM")).count() == 0


def test_status_reports_partition_and_subset(spark, sf001):
    current, crm = ST.load(spark, sf001)
    valid, rejected = ST.split_current(current)
    assert valid.count() + rejected.count() == current.count()
    assert current.select("pan").distinct().count() == current.count()
    pairs = ST.status_crm_pairs(current, crm)
    assert ST.status_mismatches(current, crm).exceptAll(pairs).count() == 0
    history = ST.status_history_with_ids(tables.card_status_log(spark, sf001))
    firsts = history.where("position = 1").drop("position")
    assert firsts.exceptAll(current.select(*firsts.columns)).count() == 0
    assert current.select(*firsts.columns).exceptAll(firsts).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    blocks, calls = C.load(spark, sf001)
    a = C.missing_callbacks(blocks, calls)
    b = C.missing_callbacks(blocks.repartition(3), calls.repartition(17, "operator"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_heavy_hitters_within_allowed_error(spark, sf001):
    body = drop_trailer(tables.call_log(spark, sf001)).select(phone_key("phone").alias("k"))
    n = body.count()
    exact = {r.k: r.c for r in body.where("k IS NOT NULL").groupBy("k").agg(F.count("*").alias("c")).collect()}
    got = {r.phone_key: r.est_calls for r in jobs.approx_phone_heavy_hitters(spark, sf001).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_delay_quantiles_within_allowed_rank_error(spark, sf001):
    blocks = jobs.prepare_blocks(spark, sf001).where("first_handled_at IS NOT NULL")
    delays: dict = {}
    for r in blocks.select("operator", minutes_between("blocked_at", "first_handled_at").alias("d")).collect():
        delays.setdefault(r.operator, []).append(r.d)
    for row in jobs.approx_handling_delay_quantiles(spark, sf001).collect():
        values = sorted(delays[row.operator])
        n = len(values)
        assert row.n_handled == n
        for q, v in ((0.5, row.p50_minutes), (0.9, row.p90_minutes), (0.99, row.p99_minutes)):
            tol = max(1, 0.01 * n)
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - tol <= q * n <= hi + tol, (row.operator, q)


def test_daily_distinct_cards_within_two_percent(spark, sf001):
    log = tables.card_status_log(spark, sf001)
    got = ST.daily_distinct_cards(log)
    exact = {r.day: r.n for r in log.where("pan IS NOT NULL").select(
        F.to_date(ST.try_parse_timestamp("changed_at")).alias("day"), "pan"
    ).groupBy("day").agg(F.count_distinct("pan").alias("n")).collect()}
    rows = got.collect()
    assert {r.day for r in rows} == set(exact)
    assert all(abs(r.est_cards - exact[r.day]) <= 0.02 * exact[r.day] for r in rows)
