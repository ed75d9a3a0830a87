-- Call volume, failures and cancellations per operator.
WITH calls AS (
    SELECT c.source_file, c.row_no, right(c.phone, 10) AS phone, substr(c.operator, 5) AS operator,
           c.started_at, c.dialing, c.failed, c.cancelled, c.talk_seconds, c.direction
    FROM call_log c
    WHERE c.row_no <> (SELECT max(m.row_no) FROM call_log m WHERE m.source_file = c.source_file)
      AND (c.phone IS NULL OR NOT starts_with(c.phone, '48'))
)
SELECT operator, count(*) AS n_calls,
       count(*) FILTER (WHERE failed = 1) AS n_failed,
       count(*) FILTER (WHERE failed = 1 AND cancelled = 1) AS n_cancelled,
       min(started_at) AS first_call_at, max(started_at) AS last_call_at
FROM calls GROUP BY operator
