-- The raw newest change of every card.
WITH typed AS (
    SELECT source_file, row_no, service, pan, CASE WHEN regexp_full_match(changed_at, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(changed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%Y-%m-%d %H:%M:%S') END AS changed_at, old_status, new_status, comment
    FROM card_status_log WHERE pan IS NOT NULL
)
SELECT source_file, row_no, service, pan, changed_at, old_status, new_status, comment
FROM (SELECT *, row_number() OVER (PARTITION BY pan ORDER BY changed_at DESC NULLS LAST, source_file, row_no) AS rn FROM typed)
WHERE rn = 1
