-- Sales of the example day, week and the two alert windows at the example instant.
WITH s AS (SELECT sale_id, sale_date AT TIME ZONE 'UTC' AS ts FROM sale)
SELECT 'day' AS scope, sale_id FROM s WHERE ts >= TIMESTAMP '2025-06-15 00:00:00' AND ts < TIMESTAMP '2025-06-16 00:00:00'
UNION ALL SELECT 'range', sale_id FROM s WHERE ts >= TIMESTAMP '2025-06-08 00:00:00' AND ts < TIMESTAMP '2025-06-15 00:00:00'
UNION ALL SELECT 'current', sale_id FROM s WHERE ts >= TIMESTAMP '2025-06-18 12:00:00' AND ts <= TIMESTAMP '2025-06-20 12:00:00'
UNION ALL SELECT 'historic', sale_id FROM s WHERE ts >= TIMESTAMP '2025-06-18 12:00:00' AND ts <= TIMESTAMP '2025-06-20 11:00:00'
