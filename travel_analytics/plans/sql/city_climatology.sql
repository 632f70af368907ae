SELECT City, month, avg(AverageTemperature) AS avg_temperature, min(AverageTemperature) AS min_temperature,
       max(AverageTemperature) AS max_temperature,
       count(DISTINCT year) FILTER (WHERE AverageTemperature IS NOT NULL) AS years
FROM us_temperatures GROUP BY City, month
