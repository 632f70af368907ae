WITH v AS (SELECT City, year, month, avg(AverageTemperature) AS temperature FROM us_temperatures
           WHERE City IS NOT NULL AND AverageTemperature IS NOT NULL GROUP BY ALL)
SELECT a.City, a.year, a.month, a.temperature, avg(b.temperature) AS rolling_mean,
       CAST(count(*) AS INTEGER) AS months_in_window
FROM v a JOIN v b ON a.City = b.City
 AND (b.year * 12 + b.month) BETWEEN (a.year * 12 + a.month) - 11 AND (a.year * 12 + a.month)
GROUP BY a.City, a.year, a.month, a.temperature
