-- Uses: missing_first_calls, prepare_calls
-- Calls near each missing first call, one subquery for each kind.
WITH ops AS (
    SELECT b.op_id, right(b.main_phone, 10) AS phone, b.operator, b.blocked_at,
           b.first_handled_at + INTERVAL 30 MINUTE AS call_deadline,
           coalesce(b.closed_at, CAST(CAST(b.first_handled_at AS DATE) + 1 AS TIMESTAMP)) AS closed_at,
           list_transform(string_split(b.extra_phones, ','), lambda x: right(trim(x, ' '), 10)) AS others
    FROM block_ops b
    WHERE b.fraud_status = 'L' AND b.op_id IN (SELECT op_id FROM missing_first_calls)
),
routed AS (
    SELECT right(phone, 10) AS phone, started_at FROM call_log c
    WHERE starts_with(phone, '48')
      AND row_no <> (SELECT max(m.row_no) FROM call_log m WHERE m.source_file = c.source_file)
)
SELECT op_id, phone, operator, blocked_at, call_deadline,
       (SELECT count(*) FROM prepare_calls k WHERE k.phone = o.phone
          AND k.started_at BETWEEN o.blocked_at AND o.call_deadline) AS n_colleague_calls,
       (SELECT count(*) FROM prepare_calls k WHERE list_contains(o.others, k.phone) AND k.phone <> ''
          AND k.phone IS DISTINCT FROM o.phone
          AND k.started_at BETWEEN o.blocked_at AND o.call_deadline) AS n_other_number_calls,
       (SELECT count(*) FROM routed k WHERE k.phone = o.phone
          AND k.started_at BETWEEN o.blocked_at AND o.call_deadline) AS n_routed_calls,
       (SELECT min(k.started_at) FROM prepare_calls k WHERE k.phone = o.phone
          AND k.started_at > o.call_deadline AND k.started_at <= o.closed_at) AS late_call_at
FROM ops o
