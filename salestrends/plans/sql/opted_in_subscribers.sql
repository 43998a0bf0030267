-- Addresses opted in to alerts and to reports.
SELECT 'alert' AS kind, subscriber_email FROM subscribers WHERE coalesce(subscribe_alert, false)
UNION ALL
SELECT 'report', subscriber_email FROM subscribers WHERE coalesce(subscribe_report, false)
