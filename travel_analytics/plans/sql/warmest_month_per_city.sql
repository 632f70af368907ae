WITH c AS (SELECT City, month, avg(AverageTemperature) AS t FROM us_temperatures
           WHERE City IS NOT NULL GROUP BY City, month HAVING avg(AverageTemperature) IS NOT NULL)
SELECT City, arg_max(month, (t, -month)) AS warmest_month, max(t) AS warmest_avg,
       arg_min(month, (t, month)) AS coldest_month, min(t) AS coldest_avg, max(t) - min(t) AS range
FROM c GROUP BY City
