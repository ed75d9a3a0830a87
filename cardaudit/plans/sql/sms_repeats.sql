-- Messages exported on more than one row.
SELECT created, phone, text, delivery, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       min(source_file) AS first_file
FROM sms_log GROUP BY created, phone, text, delivery HAVING count(*) > 1
