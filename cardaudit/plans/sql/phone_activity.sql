-- Rows per phone key in blocks, calls (no totals lines), messages and CRM.
WITH keys AS (
    SELECT right(main_phone, 10) AS k, 'b' AS t FROM block_ops
    UNION ALL
    SELECT right(c.phone, 10), 'c' FROM call_log c
    WHERE c.row_no <> (SELECT max(m.row_no) FROM call_log m WHERE m.source_file = c.source_file)
    UNION ALL SELECT right(phone, 10), 's' FROM sms_log
    UNION ALL SELECT right(phone, 10), 'r' FROM crm_events
)
SELECT k AS phone_key,
       count(*) FILTER (WHERE t = 'b') AS n_blocks, count(*) FILTER (WHERE t = 'c') AS n_calls,
       count(*) FILTER (WHERE t = 's') AS n_sms, count(*) FILTER (WHERE t = 'r') AS n_crm
FROM keys WHERE k IS NOT NULL GROUP BY k
