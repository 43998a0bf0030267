-- Each requested address marked new or already subscribed.
SELECT r.email, s.subscriber_id, s.subscriber_id IS NULL AS is_new
FROM (SELECT DISTINCT email FROM subscription_requests WHERE email IS NOT NULL) r
LEFT JOIN subscribers s ON s.subscriber_email = r.email
