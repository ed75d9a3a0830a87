-- Handled blocks and SLA breaches per operator and month.
WITH blocks AS (
    SELECT op_id, right(main_phone, 10) AS phone, right(extra_phones, 10) AS extra_phone, operator,
           fraud_status, blocked_at, first_handled_at,
           coalesce(closed_at, CAST(CAST(first_handled_at AS DATE) + 1 AS TIMESTAMP)) AS closed_at,
           comment, card_mask, amount, merchant, channel
    FROM block_ops
)
SELECT operator, CAST(date_trunc('month', blocked_at) AS DATE) AS month,
       count(*) AS n_handled,
       count(*) FILTER (WHERE epoch_us(first_handled_at) - epoch_us(blocked_at) > 30 * 60 * 1000000) AS n_breaches,
       count(*) FILTER (WHERE epoch_us(first_handled_at) - epoch_us(blocked_at) > 30 * 60 * 1000000) / count(*) AS breach_share
FROM blocks WHERE first_handled_at IS NOT NULL
GROUP BY 1, 2
