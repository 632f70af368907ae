SELECT City, year, avg(AverageTemperature) AS avg_temperature,
       count(DISTINCT month) FILTER (WHERE AverageTemperature IS NOT NULL) AS months,
       count(DISTINCT month) FILTER (WHERE AverageTemperature IS NOT NULL) = 12 AS complete
FROM us_temperatures GROUP BY City, year
