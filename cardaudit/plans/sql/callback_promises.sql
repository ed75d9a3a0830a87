-- Every callback promise with the promised hour and minute.
WITH blocks AS (
    SELECT op_id, right(main_phone, 10) AS phone, right(extra_phones, 10) AS extra_phone, operator,
           fraud_status, blocked_at, first_handled_at,
           coalesce(closed_at, CAST(CAST(first_handled_at AS DATE) + 1 AS TIMESTAMP)) AS closed_at,
           comment, card_mask, amount, merchant, channel
    FROM block_ops
),
promises AS (
    SELECT *,
           CASE WHEN regexp_full_match(substr(comment, 15, 5), '[0-9]{1,2}:[0-9]{1,2}')
                THEN CAST(split_part(substr(comment, 15, 5), ':', 1) AS INTEGER) END AS promised_hour,
           CASE WHEN regexp_full_match(substr(comment, 15, 5), '[0-9]{1,2}:[0-9]{1,2}')
                THEN CAST(split_part(substr(comment, 15, 5), ':', 2) AS INTEGER) END AS promised_minute
    FROM blocks WHERE starts_with(comment, 'Перезвонить')
)
SELECT op_id, phone, operator, fraud_status, first_handled_at, closed_at, comment,
       promised_hour, promised_minute
FROM promises
