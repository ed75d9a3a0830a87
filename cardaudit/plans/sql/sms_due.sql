-- CRM rows that require an SMS.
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
)
SELECT * FROM due
