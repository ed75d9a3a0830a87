-- The whole status log in one order: cards descending, newest change first, then by file and line.
WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(changed_at, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(changed_at, '%d.%m.%Y %H:%M:%S')
             WHEN regexp_full_match(changed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(changed_at, '%Y-%m-%d %H:%M:%S') END AS changed_at
    ) FROM card_status_log
)
SELECT row_number() OVER (ORDER BY pan DESC NULLS LAST, changed_at DESC NULLS LAST, source_file, row_no) AS position,
       source_file, row_no, service, pan, changed_at, old_status, new_status, comment
FROM typed
