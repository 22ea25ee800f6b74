-- Failure-log rows not yet notified.
SELECT count(*) AS pending FROM failure_log WHERE NOT has_email_been_sent_to_operator
