SELECT dt, City, Country, CASE WHEN dt IS NULL THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM city_temperatures
WHERE dt IS NULL OR NOT regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(dt, '%Y-%m-%d') IS NULL
