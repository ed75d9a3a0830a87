-- (message, due row) pairs on the same phone with different card digits.
WITH crm AS (
    SELECT CASE WHEN auth_time IS NOT NULL AND (CASE WHEN regexp_full_match(auth_time, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(auth_time, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(auth_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(auth_time, '%Y-%m-%d %H:%M:%S') END) IS NULL
                THEN error('unparseable auth_time') ELSE CASE WHEN regexp_full_match(auth_time, '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(auth_time, '%d.%m.%Y %H:%M:%S')
                WHEN regexp_full_match(auth_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(auth_time, '%Y-%m-%d %H:%M:%S') END END AS auth_at,
           event_user, interaction_user, card_state, fraud_flag, result, masked_pan, phone, utrnno
    FROM crm_events
),
due AS (
    SELECT auth_at, event_user, interaction_user, card_state, fraud_flag, result, masked_pan,
           CASE WHEN length(masked_pan) > 8 THEN substr(masked_pan, 10, 4) ELSE substr(masked_pan, 4, 5) END AS card_fragment,
           right(phone, 10) AS phone, utrnno
    FROM crm
    WHERE card_state = 'Заблокирована' AND fraud_flag = 'НЕТ'
      AND (result IS NULL OR result NOT IN ('Нет телефона', 'Нет мобильного телефона'))
),
sms AS (
    SELECT source_file, row_no, right(phone, 10) AS phone, text,
           nullif(regexp_extract(text, '[0-9]+'), '') AS card_fragment,
           coalesce(
               try_strptime(substr(f, 7, 4) || '-' || substr(f, 4, 2) || '-' || substr(f, 1, 2) || ' ' || substr(f, 12, 8), '%Y-%m-%d %H:%M:%S'),
               try_strptime('2023-' || substr(s, 4, 2) || '-' || substr(s, 1, 2) || ' ' || substr(s, 7, 8), '%Y-%m-%d %H:%M:%S')
           ) AS sent_at
    FROM (
        SELECT *, nullif(regexp_extract(text, '([0-9]{2}\.[0-9]{2}\.[0-9]{4}[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{2}:[0-9]{2}:[0-9]{2})|([0-9]{2}\.[0-9]{2}[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{2}:[0-9]{2}:[0-9]{2})', 1), '') AS f,
                  nullif(regexp_extract(text, '([0-9]{2}\.[0-9]{2}\.[0-9]{4}[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{2}:[0-9]{2}:[0-9]{2})|([0-9]{2}\.[0-9]{2}[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}][0-9]{2}:[0-9]{2}:[0-9]{2})', 2), '') AS s
        FROM sms_log
    )
)
SELECT s.phone, s.source_file, s.row_no, s.card_fragment AS sms_fragment, d.utrnno,
       d.card_fragment AS crm_fragment
FROM sms s JOIN due d ON s.phone = d.phone
WHERE NOT coalesce(s.card_fragment = d.card_fragment, false)
