-- Uses: prepare_blocks, prepare_calls
-- The first-call control run once for each week over what had been exported by then.
WITH file_weeks AS (
    SELECT source_file, CAST(date_trunc('week', started_at) AS DATE) AS file_week
    FROM prepare_calls WHERE started_at IS NOT NULL GROUP BY source_file, file_week
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, file_week) = 1
),
calls AS (
    SELECT k.*, f.file_week FROM prepare_calls k JOIN file_weeks f ON f.source_file = k.source_file
),
blocks AS (
    SELECT *, CAST(date_trunc('week', blocked_at) AS DATE) AS block_week FROM prepare_blocks
),
span AS (
    SELECT least((SELECT min(block_week) FROM blocks), (SELECT min(file_week) FROM calls)) AS low,
           greatest((SELECT max(block_week) FROM blocks), (SELECT max(file_week) FROM calls)) AS high
),
weeks AS (
    SELECT CAST(unnest(generate_series(low, high, INTERVAL 7 DAY)) AS DATE) AS week FROM span
),
covers AS (
    SELECT b.op_id, greatest(b.block_week, k.file_week) AS week
    FROM blocks b JOIN calls k ON k.phone IS NOT DISTINCT FROM b.phone
     AND k.operator IS NOT DISTINCT FROM b.operator
     AND k.started_at BETWEEN b.blocked_at AND b.first_handled_at + INTERVAL 30 MINUTE
    WHERE b.fraud_status = 'L'
),
runs AS (
    SELECT DISTINCT w.week, b.op_id FROM weeks w JOIN blocks b ON b.block_week <= w.week
    WHERE b.fraud_status = 'L'
      AND NOT EXISTS (SELECT 1 FROM covers c WHERE c.op_id = b.op_id AND c.week <= w.week)
),
reported AS (
    SELECT op_id, min(week) AS first_reported, max(week) AS last_reported FROM runs GROUP BY op_id
)
SELECT op_id, first_reported,
       (SELECT min(week) FROM weeks WHERE week > last_reported) AS cleared_in
FROM reported
