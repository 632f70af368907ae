WITH t AS (SELECT * FROM us_temperatures WHERE City IS NOT NULL AND AverageTemperature IS NOT NULL),
     v AS (SELECT City, year, month, avg(AverageTemperature) AS temperature FROM t GROUP BY ALL),
     n AS (SELECT City, month, avg(AverageTemperature) AS normal FROM t GROUP BY ALL)
SELECT v.City, v.year, v.month, v.temperature, n.normal, v.temperature - n.normal AS anomaly
FROM v JOIN n USING (City, month)
