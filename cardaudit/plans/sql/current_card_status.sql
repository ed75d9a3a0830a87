-- One current status per card with the one-step inherited transaction id.
WITH history AS (
    SELECT source_file, row_no, service, pan, CASE WHEN regexp_full_match(changed_at, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(changed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(changed_at, '%Y-%m-%d %H:%M:%S') END AS changed_at, old_status, new_status, comment,
           CASE WHEN new_status = '2 (WARM CARD)' THEN right(comment, 11) END AS utrnno
    FROM card_status_log
    WHERE (new_status IS NULL OR new_status <> '50 (AUTO LOCKED CARD)') AND pan IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER w AS position, lead(utrnno) OVER w AS next_utrnno
    FROM history
    WINDOW w AS (PARTITION BY pan ORDER BY changed_at DESC NULLS LAST, source_file, row_no)
),
current AS (
    SELECT source_file, row_no, service, pan, changed_at, old_status, new_status, comment,
           coalesce(utrnno, next_utrnno) AS utrnno
    FROM ordered WHERE position = 1
),
valid AS (
    SELECT *, TRY_CAST(regexp_replace(utrnno, '^\s+|\s+$', '', 'g') AS BIGINT) AS utrnno_id FROM current WHERE coalesce(regexp_full_match(regexp_replace(utrnno, '^\s+|\s+$', '', 'g'), '[0-9]{1,18}'), false)
)
SELECT source_file, row_no, service, pan, changed_at, old_status, new_status, comment, utrnno FROM current
