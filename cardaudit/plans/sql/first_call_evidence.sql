-- Every (L block row, call) pair that satisfies the first-call rule.
WITH blocks AS (
    SELECT op_id, right(main_phone, 10) AS phone, right(extra_phones, 10) AS extra_phone, operator,
           fraud_status, blocked_at, first_handled_at,
           coalesce(closed_at, CAST(CAST(first_handled_at AS DATE) + 1 AS TIMESTAMP)) AS closed_at,
           comment, card_mask, amount, merchant, channel
    FROM block_ops
),
calls AS (
    SELECT c.source_file, c.row_no, right(c.phone, 10) AS phone, substr(c.operator, 5) AS operator,
           c.started_at, c.dialing, c.failed, c.cancelled, c.talk_seconds, c.direction
    FROM call_log c
    WHERE c.row_no <> (SELECT max(m.row_no) FROM call_log m WHERE m.source_file = c.source_file)
      AND (c.phone IS NULL OR NOT starts_with(c.phone, '48'))
),
candidates AS (
    SELECT *, first_handled_at + INTERVAL 30 MINUTE AS call_deadline FROM blocks WHERE fraud_status = 'L'
)
SELECT x.op_id, x.phone, x.operator, x.blocked_at, x.call_deadline,
       k.source_file, k.row_no, k.started_at, k.failed, k.cancelled
FROM candidates x JOIN calls k ON x.phone IS NOT DISTINCT FROM k.phone AND x.operator IS NOT DISTINCT FROM k.operator
          AND k.started_at >= x.blocked_at AND k.started_at <= x.call_deadline
