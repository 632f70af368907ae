SELECT column_name, rows, nulls, CASE WHEN rows > 0 THEN nulls / rows END AS null_share FROM (SELECT 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls FROM fact UNION ALL SELECT 'year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE year IS NULL) AS nulls FROM fact UNION ALL SELECT 'month' AS column_name, count(*) AS rows, count(*) FILTER (WHERE month IS NULL) AS nulls FROM fact UNION ALL SELECT 'port_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE port_city IS NULL) AS nulls FROM fact UNION ALL SELECT 'port_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE port_state IS NULL) AS nulls FROM fact UNION ALL SELECT 'model' AS column_name, count(*) AS rows, count(*) FILTER (WHERE model IS NULL) AS nulls FROM fact UNION ALL SELECT 'address' AS column_name, count(*) AS rows, count(*) FILTER (WHERE address IS NULL) AS nulls FROM fact UNION ALL SELECT 'resident' AS column_name, count(*) AS rows, count(*) FILTER (WHERE resident IS NULL) AS nulls FROM fact UNION ALL SELECT 'age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE age IS NULL) AS nulls FROM fact UNION ALL SELECT 'gender' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gender IS NULL) AS nulls FROM fact UNION ALL SELECT 'visa' AS column_name, count(*) AS rows, count(*) FILTER (WHERE visa IS NULL) AS nulls FROM fact UNION ALL SELECT 'airline' AS column_name, count(*) AS rows, count(*) FILTER (WHERE airline IS NULL) AS nulls FROM fact UNION ALL SELECT 'day_stayed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE day_stayed IS NULL) AS nulls FROM fact UNION ALL SELECT 'arrival_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE arrival_date IS NULL) AS nulls FROM fact UNION ALL SELECT 'departure_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE departure_date IS NULL) AS nulls FROM fact)
