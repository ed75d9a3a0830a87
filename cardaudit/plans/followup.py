"""Follow-up on the controls' exceptions: what happened instead, to whom, and who answers for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardaudit.config import CallConfig, SmsConfig
from cardaudit.functions import phone_key, try_parse_timestamp, whole_seconds_between
from cardaudit.operators.intervals import earliest_point_within, least_within, sums_within
from cardaudit.operators.joins import semi_join
from cardaudit.operators.sizing import settled_if_small
from cardaudit.operators.transforms import drop_trailer, filter_prefix, union_exports
from cardaudit.plans import calls as C

CALLS = CallConfig()
SMS = SmsConfig()

_SUMS = ("failed", "cancelled", "talk_seconds")


def call_totals_check(call_log: DataFrame, label: str = "Итого") -> DataFrame:
    """Per telephony export: do the calls add up to what its last line, the totals line, states?

    A file cut short shows here before the controls drop its last line. A file whose last line is
    not labelled as totals is incomplete.
    """
    last = F.max_by(F.struct("phone", *_SUMS), "row_no").alias("last")
    files = call_log.groupBy("source_file").agg(
        F.count("*").alias("n"), last, *[F.sum(c).alias(c) for c in _SUMS]
    )
    has_totals = F.coalesce(F.col("last.phone") == label, F.lit(False))
    sums = {c: F.col(c) - F.col(f"last.{c}") for c in _SUMS}
    complete = has_totals
    columns: list[Column] = []
    for c, total in sums.items():
        stated = F.col(f"last.{c}").cast("long")
        complete = complete & (total == stated)
        columns += [total.alias(f"{c}_sum"), stated.alias(f"{c}_stated")]
    return files.select(
        "source_file", (F.col("n") - 1).alias("n_calls"), has_totals.alias("has_totals"), *columns,
        complete.alias("complete"),
    )


def callback_latency_by_operator(
    blocks: DataFrame, calls: DataFrame, cfg: CallConfig = CALLS
) -> DataFrame:
    """Per first-handling operator: the share of promised callbacks kept, and how far off they came.

    An operation's distance is that of its earliest satisfying call, in clock minutes from the
    promised time. Distances are whole minutes within the tolerance, so the exact percentiles count
    a handful of values for each operator.
    """
    asked = C.callback_promises(blocks, cfg).select("operator", "op_id").distinct()
    kept = C.callback_call_evidence(blocks, calls, cfg).groupBy("op_id").agg(
        F.min(F.struct("started_at", "clock_distance")).alias("first")
    )
    rows = asked.join(kept, "op_id", "left").withColumn("distance", F.col("first.clock_distance"))
    return rows.groupBy("operator").agg(
        F.count("*").alias("n_operations"),
        F.count("first").alias("n_kept"),
        (F.count("first") / F.count("*")).alias("kept_share"),
        F.min("distance").alias("min_distance"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY distance)").cast("int").alias("median_distance"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY distance)").cast("int").alias("p90_distance"),
        F.max("distance").alias("max_distance"),
    )


def missing_first_call_review(
    block_ops: DataFrame, call_log: DataFrame, cfg: CallConfig = CALLS
) -> DataFrame:
    """For each missing first call: calls by colleagues, to other numbers, over routed lines, or late.

    Equal rows of the report are answered once and repeated at the end. The client's other numbers
    are the comma-separated parts of the block's full list. A late call comes after the deadline but
    before the handling was closed.
    """
    lines = drop_trailer(call_log)
    calls = C.direct_calls(lines, cfg)
    blocks = C.prepare_blocks(block_ops, cfg, also=["extra_phones"])
    case = ["op_id", "phone", "operator", "blocked_at", "call_deadline", "closed_at", "extra_phones"]
    cases = C.missing_first_calls(blocks, calls, cfg).groupBy(*case).agg(F.count("*").cast("int").alias("copies"))
    # The report is asked three questions; it runs once.
    cases = cases.withColumn("case_id", F.monotonically_increasing_id()).checkpoint()

    parts = F.transform(F.split("extra_phones", ","), lambda p: phone_key(F.trim(p), cfg.phone_key_len))
    others = F.filter(F.array_distinct(parts), lambda p: (p != "") & ~p.eqNullSafe(F.col("phone")))
    window = ["case_id", "blocked_at", "call_deadline"]
    own = cases.select(*window, F.col("phone").alias("number"), F.lit(False).alias("other"))
    asked = own.union(cases.select(*window, F.explode(others), F.lit(True))).where("number is not null")

    routed = filter_prefix(lines, "phone", cfg.routed_prefix).select(
        phone_key("phone", cfg.phone_key_len).alias("number"), "started_at", F.lit(0).alias("direct"), F.lit(1).alias("routed")
    )
    direct = calls.select(F.col("phone").alias("number"), "started_at", F.lit(1).alias("direct"), F.lit(0).alias("routed"))
    in_time = sums_within(
        asked, routed.union(direct), ["number"], "blocked_at", "call_deadline", "started_at", ["direct", "routed"],
        ["case_id", "other"],
    )
    counted = in_time.select(
        "case_id", F.when(~F.col("other"), F.col("direct")).alias("n_colleague_calls"),
        F.when(F.col("other"), F.col("direct")).alias("n_other_number_calls"),
        F.when(~F.col("other"), F.col("routed")).alias("n_routed_calls"),
    )
    after = F.col("call_deadline") + F.expr("INTERVAL '0.000001' SECOND")
    late = earliest_point_within(
        cases.where("phone is not null").withColumn("after", after), calls.select("phone", "started_at"),
        ["phone"], "after", "closed_at", "started_at", ["case_id"], "late_call_at",
    )
    counts = ["n_colleague_calls", "n_other_number_calls", "n_routed_calls"]
    answers = union_exports([counted, late]).groupBy("case_id").agg(
        *[F.sum(c).alias(c) for c in counts], F.min("late_call_at").alias("late_call_at")
    )
    rows = cases.join(answers, "case_id", "left").fillna(0, counts)
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*case[:5], *counts, "late_call_at")


def first_call_exception_register(
    block_ops: DataFrame, call_log: DataFrame, cfg: CallConfig = CALLS
) -> DataFrame:
    """When weekly runs of the first-call control first report an operation, and which run clears it.

    A week's run sees the blocks up to that week and the call files of weeks up to it; a file's week
    holds most of its calls, the earliest at a tie. An operation is reported from the week of its
    first block until the week in which a block and a call that covers it have both been seen, so
    two minima per operation replace the weekly runs.
    """
    def week(column: str) -> Column:
        return F.to_date(F.date_trunc("week", F.col(column)))

    calls = C.prepare_calls(call_log, cfg)
    weekly = calls.where("started_at is not null").groupBy("source_file", week("started_at").alias("file_week")).count()
    first = Window.partitionBy("source_file").orderBy(F.desc("count"), "file_week")
    file_weeks = weekly.withColumn("place", F.row_number().over(first)).where("place = 1")
    file_weeks = settled_if_small(file_weeks.select("source_file", "file_week"))
    seen = calls.join(file_weeks, "source_file")

    candidates = C.first_call_candidates(C.prepare_blocks(block_ops, cfg), cfg)
    candidates = candidates.select("op_id", "phone", "operator", "blocked_at", "call_deadline").distinct()
    covered = least_within(
        candidates, seen, ["phone", "operator"], "blocked_at", "call_deadline", "started_at", "file_week",
        ["op_id", "blocked_at"], "file_week",
    ).where("file_week is not null")
    cleared = covered.groupBy("op_id").agg(F.min(F.greatest(week("blocked_at"), "file_week")).alias("cleared_in"))
    reported = candidates.groupBy("op_id").agg(F.min(week("blocked_at")).alias("first_reported"))
    return reported.join(cleared, "op_id", "left").where("cleared_in is null or cleared_in > first_reported")


def sms_due_evidence(sms: DataFrame, due: DataFrame) -> DataFrame:
    """For each due SMS: was the client told of this operation, only of this card, or of anything?

    Messages are counted per phone, card and operation time before they meet the due rows, so a busy
    phone never forms pairs. A null phone equals a null phone; null card digits and times equal nothing.
    """
    rows = due.select("phone", "card_fragment", "auth_at", "event_user", "utrnno")
    moments = sms.groupBy("phone", "card_fragment", "sent_at").agg(F.count("*").alias("n"))
    levels = {"n_phone": {}, "n_card": {"card_fragment": "card_fragment"}}
    levels["n_operation"] = {**levels["n_card"], "sent_at": "auth_at"}
    for name, equal in levels.items():
        counts = moments.groupBy(F.col("phone").alias("to"), *[F.col(c).alias(f"its_{c}") for c in equal])
        match = F.col("phone").eqNullSafe(F.col("to"))
        for theirs, ours in equal.items():
            match = match & (F.col(f"its_{theirs}") == F.col(ours))
        counts = counts.agg(F.sum("n").alias(name))
        rows = rows.join(counts, match, "left").drop("to", *[f"its_{c}" for c in equal])
    rows = rows.fillna(0, list(levels))
    best = (
        F.when(F.col("n_operation") > 0, "operation").when(F.col("n_card") > 0, "card")
        .when(F.col("n_phone") > 0, "phone").otherwise("none")
    )
    return rows.withColumn("best_match", best)


def card_block_latency(crm: DataFrame, warm_ids: DataFrame) -> DataFrame:
    """Per CRM transaction: seconds from its authorisation to the first card block that names it."""
    authorised = crm.where("utrnno is not null").groupBy("utrnno").agg(F.min("auth_at").alias("authorised_at"))
    blocked = warm_ids.where("utrnno is not null").groupBy("utrnno").agg(F.min("changed_at").alias("blocked_at"))
    return authorised.join(blocked, "utrnno", "left").withColumn(
        "latency_seconds", whole_seconds_between("authorised_at", "blocked_at")
    )


def crm_user_scorecard(
    crm: DataFrame, due: DataFrame, not_sent: DataFrame, mismatches: DataFrame, crm_only: DataFrame
) -> DataFrame:
    """Per CRM employee: events recorded, and their rows in the SMS and status reports."""
    reports = {
        "n_events": crm, "n_sms_due": due, "n_sms_not_sent": not_sent,
        "n_status_mismatches": mismatches, "n_crm_only": crm_only,
    }
    rows = union_exports([df.select("event_user", F.lit(name).alias("report")) for name, df in reports.items()])
    return rows.groupBy("event_user").agg(*[F.count_if(F.col("report") == name).alias(name) for name in reports])


def client_case_timeline(
    clients: DataFrame, blocks: DataFrame, calls: DataFrame, sms_log: DataFrame, crm_events: DataFrame,
    status_log: DataFrame, warm_ids: DataFrame, cfg: SmsConfig = SMS,
) -> DataFrame:
    """All that the five exports hold about each phone of ``clients``, as one timeline.

    Card status changes carry no phone; they belong to a client when the card's log names a
    transaction of one of the client's CRM rows. Unreadable times are null.
    """
    def entries(df: DataFrame, kind: str, at, record, detail, lineage: bool = True) -> DataFrame:
        source = ["source_file", "row_no"] if lineage else [
            F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("long").alias("row_no")
        ]
        return df.select(
            "phone", at.alias("event_at"), F.lit(kind).alias("kind"), record.cast("string").alias("record"),
            F.col(detail).alias("detail"), *source,
        )

    clients = clients.where("phone is not null").select("phone").distinct()
    key = phone_key("phone", cfg.phone_key_len)
    crm = crm_events.withColumn("phone", key)
    created = F.when(F.col("created").rlike(r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}\z"), F.concat("created", F.lit(":00")))
    nothing = F.lit(None)
    with_phone = union_exports([
        entries(blocks, "block", F.col("blocked_at"), F.col("op_id"), "comment", lineage=False),
        entries(calls, "call", F.col("started_at"), nothing, "operator"),
        entries(
            sms_log.withColumn("phone", key), "sms",
            try_parse_timestamp(created), nothing, "text",
        ),
        entries(crm, "crm", try_parse_timestamp("event_time"), F.col("utrnno"), "result", lineage=False),
    ])
    ids = semi_join(crm, clients, ["phone"]).where("utrnno is not null").select("phone", "utrnno").distinct()
    cards = ids.join(warm_ids.select("utrnno", "pan").distinct(), "utrnno").select("phone", "pan").distinct()
    status = status_log.join(cards, "pan")
    return semi_join(with_phone, clients, ["phone"]).unionByName(
        entries(status, "status", try_parse_timestamp("changed_at"), F.col("pan"), "new_status")
    )
