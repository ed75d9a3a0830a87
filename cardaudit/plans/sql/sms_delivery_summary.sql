-- Messages per day of creation and delivery state.
WITH days AS (
    SELECT *,
           CASE WHEN regexp_full_match(created, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(substr(created, 7, 4) || '-' || substr(created, 4, 2) || '-' || substr(created, 1, 2) AS DATE)
           END AS day
    FROM sms_log
),
counts AS (
    SELECT day, delivery, count(*) AS n_rows, count(DISTINCT right(phone, 10)) AS n_phones
    FROM days GROUP BY day, delivery
),
messages AS (
    SELECT day, delivery, count(*) AS n_messages
    FROM (SELECT DISTINCT day, created, phone, text, delivery FROM days) GROUP BY day, delivery
)
SELECT c.day, c.delivery, c.n_rows, m.n_messages, c.n_phones
FROM counts c JOIN messages m
  ON c.day IS NOT DISTINCT FROM m.day AND c.delivery IS NOT DISTINCT FROM m.delivery
