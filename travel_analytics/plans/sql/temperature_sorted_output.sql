SELECT * FROM us_temperatures ORDER BY month, City NULLS FIRST
