-- Uses: prepare_sms, sms_due
-- Messages to the phone of each due row, about its card and about its very operation.
WITH numbered AS (
    SELECT row_number() OVER () AS id, * FROM sms_due
),
counted AS (
    SELECT d.phone, d.card_fragment, d.auth_at, d.event_user, d.utrnno,
           count(m.source_file) AS n_phone,
           count(*) FILTER (m.card_fragment = d.card_fragment) AS n_card,
           count(*) FILTER (m.card_fragment = d.card_fragment AND m.sent_at = d.auth_at) AS n_operation
    FROM numbered d LEFT JOIN prepare_sms m ON m.phone IS NOT DISTINCT FROM d.phone
    GROUP BY d.id, d.phone, d.card_fragment, d.auth_at, d.event_user, d.utrnno
)
SELECT *, CASE WHEN n_operation > 0 THEN 'operation' WHEN n_card > 0 THEN 'card'
               WHEN n_phone > 0 THEN 'phone' ELSE 'none' END AS best_match
FROM counted
