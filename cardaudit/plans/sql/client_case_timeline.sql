-- Uses: missing_first_calls, missing_callbacks, sla_breaches, sms_not_sent, prepare_blocks, prepare_calls, warm_card_transaction_ids
-- Every source row that belongs to a client of an exception report.
WITH clients AS (
    SELECT phone FROM missing_first_calls UNION SELECT phone FROM missing_callbacks
    UNION SELECT phone FROM sla_breaches UNION SELECT phone FROM sms_not_sent
),
crm AS (
    SELECT *, right(phone, 10) AS key FROM crm_events
),
cards AS (
    SELECT DISTINCT c.key AS phone, w.pan FROM crm c JOIN warm_card_transaction_ids w ON w.utrnno = c.utrnno
    WHERE c.key IN (SELECT phone FROM clients WHERE phone IS NOT NULL)
),
entries AS (
    SELECT phone, blocked_at AS event_at, 'block' AS kind, op_id AS record, comment AS detail,
           CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS row_no FROM prepare_blocks
    UNION ALL
    SELECT phone, started_at, 'call', NULL, operator, source_file, row_no FROM prepare_calls
    UNION ALL
    SELECT right(phone, 10), try_strptime(created, '%d.%m.%Y %H:%M'), 'sms', NULL, text, source_file, row_no FROM sms_log
    UNION ALL
    SELECT key, try_strptime(event_time, ['%d.%m.%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']), 'crm',
           CAST(utrnno AS VARCHAR), result, NULL, NULL FROM crm
)
SELECT * FROM entries WHERE phone IN (SELECT phone FROM clients WHERE phone IS NOT NULL)
UNION ALL
SELECT c.phone, try_strptime(s.changed_at, ['%d.%m.%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']), 'status', s.pan, s.new_status,
       s.source_file, s.row_no
FROM card_status_log s JOIN cards c ON c.pan = s.pan
