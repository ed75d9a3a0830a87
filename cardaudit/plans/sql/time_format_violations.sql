-- Time texts in the CRM and status exports that do not parse.
SELECT 'crm_events' AS table_name, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS BIGINT) AS row_no,
       utrnno, auth_time AS value
FROM crm_events WHERE auth_time IS NOT NULL AND (CASE WHEN regexp_full_match(auth_time, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(auth_time, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(auth_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(auth_time, '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL
SELECT 'card_status_log', source_file, row_no, CAST(NULL AS BIGINT), changed_at
FROM card_status_log WHERE changed_at IS NOT NULL AND (CASE WHEN regexp_full_match(changed_at, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(changed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%Y-%m-%d %H:%M:%S') END) IS NULL
