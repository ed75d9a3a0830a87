-- Transaction ids named by warm-card changes.
SELECT source_file, row_no, pan, CASE WHEN regexp_full_match(changed_at, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(changed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%Y-%m-%d %H:%M:%S') END AS changed_at, right(comment, 11) AS utrnno_text,
       CASE WHEN coalesce(regexp_full_match(regexp_replace(right(comment, 11), '^\s+|\s+$', '', 'g'), '[0-9]{1,18}'), false) THEN TRY_CAST(regexp_replace(right(comment, 11), '^\s+|\s+$', '', 'g') AS BIGINT) END AS utrnno
FROM card_status_log WHERE new_status = '2 (WARM CARD)'
