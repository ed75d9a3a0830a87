-- Every (callback promise, call) pair that satisfies the promise.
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
promises AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(comment, 15, 5), '[0-9]{1,2}:[0-9]{1,2}')
                THEN CAST(split_part(substr(comment, 15, 5), ':', 1) AS INTEGER) END AS promised_hour,
           CASE WHEN regexp_full_match(substr(comment, 15, 5), '[0-9]{1,2}:[0-9]{1,2}')
                THEN CAST(split_part(substr(comment, 15, 5), ':', 2) AS INTEGER) END AS promised_minute
    FROM blocks WHERE starts_with(comment, 'Перезвонить')
)
SELECT y.op_id, y.phone, y.promised_hour, y.promised_minute, k.source_file, k.row_no,
       k.operator, k.started_at,
       CAST(abs(60 * (hour(k.started_at) - y.promised_hour) + minute(k.started_at) - y.promised_minute) AS INTEGER) AS clock_distance
FROM promises y JOIN calls k ON y.phone IS NOT DISTINCT FROM k.phone
          AND k.started_at >= y.first_handled_at AND k.started_at <= y.closed_at
          AND abs(60 * (hour(k.started_at) - y.promised_hour) + minute(k.started_at) - y.promised_minute) <= 10
