-- Blocks and call-control exceptions per day of blocking.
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
),
missing_first AS (
    SELECT * FROM candidates c0 WHERE NOT EXISTS (
        SELECT 1 FROM candidates x JOIN calls k ON x.phone IS NOT DISTINCT FROM k.phone AND x.operator IS NOT DISTINCT FROM k.operator
          AND k.started_at >= x.blocked_at AND k.started_at <= x.call_deadline WHERE x.op_id = c0.op_id)
),
promises AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(comment, 15, 5), '[0-9]{1,2}:[0-9]{1,2}')
                THEN CAST(split_part(substr(comment, 15, 5), ':', 1) AS INTEGER) END AS promised_hour,
           CASE WHEN regexp_full_match(substr(comment, 15, 5), '[0-9]{1,2}:[0-9]{1,2}')
                THEN CAST(split_part(substr(comment, 15, 5), ':', 2) AS INTEGER) END AS promised_minute
    FROM blocks WHERE starts_with(comment, 'Перезвонить')
),
missing_cb AS (
    SELECT * FROM promises p0 WHERE NOT EXISTS (
        SELECT 1 FROM promises y JOIN calls k ON y.phone IS NOT DISTINCT FROM k.phone
          AND k.started_at >= y.first_handled_at AND k.started_at <= y.closed_at
          AND abs(60 * (hour(k.started_at) - y.promised_hour) + minute(k.started_at) - y.promised_minute) <= 10 WHERE y.op_id = p0.op_id)
),
sla AS (
    SELECT * FROM blocks WHERE epoch_us(first_handled_at) - epoch_us(blocked_at) > 30 * 60 * 1000000
),
tagged AS (
    SELECT CAST(blocked_at AS DATE) AS day, 'b' AS k FROM blocks
    UNION ALL SELECT CAST(blocked_at AS DATE), 'f' FROM missing_first
    UNION ALL SELECT CAST(blocked_at AS DATE), 'c' FROM missing_cb
    UNION ALL SELECT CAST(blocked_at AS DATE), 's' FROM sla
)
SELECT day,
       count(*) FILTER (WHERE k = 'b') AS n_blocks,
       count(*) FILTER (WHERE k = 'f') AS n_missing_first_calls,
       count(*) FILTER (WHERE k = 'c') AS n_missing_callbacks,
       count(*) FILTER (WHERE k = 's') AS n_sla_breaches
FROM tagged GROUP BY day HAVING count(*) FILTER (WHERE k = 'b') > 0
