-- Prepared CRM export with the parsed authorisation time.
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
)
SELECT * FROM crm
