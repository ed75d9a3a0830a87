-- Uses: prepare_crm, warm_card_transaction_ids
-- First authorisation and first card block of each CRM transaction.
WITH ids AS (
    SELECT utrnno, min(auth_at) AS authorised_at,
           (SELECT min(w.changed_at) FROM warm_card_transaction_ids w WHERE w.utrnno = c.utrnno) AS blocked_at
    FROM prepare_crm c WHERE utrnno IS NOT NULL GROUP BY utrnno
)
SELECT *, date_diff('second', authorised_at, blocked_at) AS latency_seconds FROM ids
