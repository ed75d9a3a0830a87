-- Transaction ids on more than one CRM row.
WITH counts AS (
    SELECT utrnno, count(*) AS n_rows, count(DISTINCT card_state) AS n_card_states
    FROM crm_events WHERE utrnno IS NOT NULL GROUP BY utrnno HAVING count(*) > 1
),
distinct_rows AS (
    SELECT utrnno, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM crm_events) GROUP BY utrnno
)
SELECT c.utrnno, c.n_rows, d.n_distinct_rows, c.n_card_states
FROM counts c JOIN distinct_rows d ON c.utrnno = d.utrnno
