-- Each requested address against the form rule and the table rule.
SELECT email,
       regexp_full_match(email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+') AS form_ok,
       regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', 'i') AS table_ok,
       regexp_full_match(email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+')
         AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', 'i') AS valid
FROM (SELECT DISTINCT email FROM subscription_requests WHERE email IS NOT NULL)
