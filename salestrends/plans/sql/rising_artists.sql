WITH sold AS (
  SELECT CAST(sale_date AS DATE) AS day, artist_name
  FROM sale JOIN releases USING (release_id) JOIN artists USING (artist_id)
  WHERE artist_name NOT IN ('Various Artists', 'Various')
), days AS (
  SELECT CAST(unnest(generate_series(
    (SELECT min(CAST(sale_date AS DATE)) FROM sale) + INTERVAL 3 DAY, (SELECT max(CAST(sale_date AS DATE)) FROM sale), INTERVAL 1 DAY
  )) AS DATE) AS sale_day
), counted AS (
  SELECT sale_day, artist_name,
    count(*) FILTER (WHERE day >= sale_day - 1) AS recent_units,
    count(*) FILTER (WHERE day < sale_day - 1) AS earlier_units
  FROM days JOIN sold ON day BETWEEN sale_day - 3 AND sale_day
  GROUP BY ALL
)
SELECT sale_day, artist_name, recent_units, earlier_units,
  100.0 * (recent_units - earlier_units) / nullif(earlier_units, 0) AS growth_pct
FROM counted WHERE recent_units > 0
