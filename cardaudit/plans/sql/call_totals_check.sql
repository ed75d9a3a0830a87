-- Sums of each telephony export's calls against its last line.
WITH marked AS (
    SELECT *, row_no = max(row_no) OVER (PARTITION BY source_file) AS is_last FROM call_log
),
sums AS (
    SELECT source_file, count(*) FILTER (NOT is_last) AS n_calls,
           coalesce(any_value(phone) FILTER (is_last) = 'Итого', false) AS has_totals,
           CAST(coalesce(sum(failed) FILTER (NOT is_last), 0) AS BIGINT) AS failed_sum,
           CAST(max(failed) FILTER (is_last) AS BIGINT) AS failed_stated,
           CAST(coalesce(sum(cancelled) FILTER (NOT is_last), 0) AS BIGINT) AS cancelled_sum,
           CAST(max(cancelled) FILTER (is_last) AS BIGINT) AS cancelled_stated,
           CAST(coalesce(sum(talk_seconds) FILTER (NOT is_last), 0) AS BIGINT) AS talk_seconds_sum,
           CAST(max(talk_seconds) FILTER (is_last) AS BIGINT) AS talk_seconds_stated
    FROM marked GROUP BY source_file
)
SELECT *, has_totals AND failed_sum = failed_stated AND cancelled_sum = cancelled_stated
          AND talk_seconds_sum = talk_seconds_stated AS complete
FROM sums
