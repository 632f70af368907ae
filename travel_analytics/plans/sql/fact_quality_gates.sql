SELECT target, "check", violations, violations = 0 AS passed FROM (
  SELECT 'arrivals' AS target, 'non_empty' AS "check", CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM fact
  UNION ALL SELECT 'arrivals', 'key_not_null', count(*) FILTER (WHERE id IS NULL) FROM fact
  UNION ALL SELECT 'temperatures', 'non_empty', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM us_temperatures
  UNION ALL SELECT 'temperatures', 'month_at_most_12', count(*) FILTER (WHERE month > 12) FROM us_temperatures)
