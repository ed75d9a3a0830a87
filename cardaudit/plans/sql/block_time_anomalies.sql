-- Block rows with missing or impossible handling times, one row per anomaly.
SELECT op_id, main_phone, operator, blocked_at, first_handled_at, closed_at, 'never_handled' AS anomaly
FROM block_ops WHERE first_handled_at IS NULL
UNION ALL
SELECT op_id, main_phone, operator, blocked_at, first_handled_at, closed_at, 'handled_before_block'
FROM block_ops WHERE first_handled_at < blocked_at
UNION ALL
SELECT op_id, main_phone, operator, blocked_at, first_handled_at, closed_at, 'closed_before_handling'
FROM block_ops WHERE closed_at < first_handled_at
