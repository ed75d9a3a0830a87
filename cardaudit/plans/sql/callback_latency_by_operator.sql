-- Uses: callback_promises, callback_call_evidence
-- Callbacks kept per operator, with ranks of the distances of the first satisfying calls.
WITH firsts AS (
    SELECT op_id, clock_distance AS distance FROM callback_call_evidence
    QUALIFY row_number() OVER (PARTITION BY op_id ORDER BY started_at, clock_distance) = 1
),
asked AS (
    SELECT DISTINCT p.operator, p.op_id, f.distance
    FROM callback_promises p LEFT JOIN firsts f ON f.op_id = p.op_id
),
ranked AS (
    SELECT *, count(distance) OVER (PARTITION BY operator) AS n,
           count(distance) OVER (PARTITION BY operator ORDER BY distance NULLS LAST) AS upto
    FROM asked
)
SELECT operator, count(*) AS n_operations, count(distance) AS n_kept,
       count(distance) / count(*) AS kept_share, min(distance) AS min_distance,
       min(distance) FILTER (2 * upto >= n) AS median_distance,
       min(distance) FILTER (10 * upto >= 9 * n) AS p90_distance, max(distance) AS max_distance
FROM ranked GROUP BY operator
