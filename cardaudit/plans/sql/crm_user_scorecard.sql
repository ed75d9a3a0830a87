-- Uses: prepare_crm, sms_due, sms_not_sent, status_mismatches, crm_only
-- Rows of each report per CRM employee.
SELECT event_user, count(*) AS n_events,
       (SELECT count(*) FROM sms_due r WHERE r.event_user = c.event_user) AS n_sms_due,
       (SELECT count(*) FROM sms_not_sent r WHERE r.event_user = c.event_user) AS n_sms_not_sent,
       (SELECT count(*) FROM status_mismatches r WHERE r.event_user = c.event_user) AS n_status_mismatches,
       (SELECT count(*) FROM crm_only r WHERE r.event_user = c.event_user) AS n_crm_only
FROM prepare_crm c GROUP BY event_user
