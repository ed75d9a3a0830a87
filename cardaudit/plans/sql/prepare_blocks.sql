-- Prepared block export: phone keys and the defaulted end of handling.
WITH blocks AS (
    SELECT op_id, right(main_phone, 10) AS phone, right(extra_phones, 10) AS extra_phone, operator,
           fraud_status, blocked_at, first_handled_at,
           coalesce(closed_at, CAST(CAST(first_handled_at AS DATE) + 1 AS TIMESTAMP)) AS closed_at,
           comment, card_mask, amount, merchant, channel
    FROM block_ops
)
SELECT * FROM blocks
