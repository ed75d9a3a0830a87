-- Call lines in a later weekly report than the week of the call (file week = modal week).
WITH weekly AS (
    SELECT source_file, CAST(date_trunc('week', started_at) AS DATE) AS week, count(*) AS n
    FROM call_log WHERE started_at IS NOT NULL GROUP BY 1, 2
),
file_weeks AS (
    SELECT source_file, week AS file_week FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY n DESC, week DESC) AS rk FROM weekly
    ) WHERE rk = 1
)
SELECT c.source_file, c.row_no, c.phone, c.operator, c.started_at, f.file_week,
       CAST(date_trunc('week', c.started_at) AS DATE) AS row_week,
       CAST((f.file_week - CAST(date_trunc('week', c.started_at) AS DATE)) / 7 AS INTEGER) AS weeks_late
FROM call_log c JOIN file_weeks f ON c.source_file = f.source_file
WHERE CAST(date_trunc('week', c.started_at) AS DATE) < f.file_week
