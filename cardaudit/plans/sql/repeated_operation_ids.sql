-- Operation numbers on more than one block row.
WITH counts AS (
    SELECT op_id, count(*) AS n_rows, count(DISTINCT right(main_phone, 10)) AS n_phones
    FROM block_ops GROUP BY op_id HAVING count(*) > 1
),
distinct_rows AS (
    SELECT op_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM block_ops) GROUP BY op_id
)
SELECT c.op_id, c.n_rows, d.n_distinct_rows, c.n_phones
FROM counts c JOIN distinct_rows d ON c.op_id = d.op_id
