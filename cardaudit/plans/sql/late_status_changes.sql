-- Status changes in a later weekly file than the week of the change (file week = modal week).
WITH typed AS (
    SELECT source_file, row_no, pan, new_status, CASE WHEN regexp_full_match(changed_at, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(changed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%Y-%m-%d %H:%M:%S') END AS changed_ts FROM card_status_log
),
weekly AS (
    SELECT source_file, CAST(date_trunc('week', changed_ts) AS DATE) AS week, count(*) AS n
    FROM typed WHERE changed_ts IS NOT NULL GROUP BY 1, 2
),
file_weeks AS (
    SELECT source_file, week AS file_week FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, week DESC) AS rk FROM weekly
    ) WHERE rk = 1
)
SELECT t.source_file, t.row_no, t.pan, t.changed_ts AS changed_at, t.new_status, f.file_week,
       CAST(date_trunc('week', t.changed_ts) AS DATE) AS row_week,
       CAST((f.file_week - CAST(date_trunc('week', t.changed_ts) AS DATE)) / 7 AS INTEGER) AS weeks_late
FROM typed t JOIN file_weeks f ON t.source_file = f.source_file
WHERE CAST(date_trunc('week', t.changed_ts) AS DATE) < f.file_week
