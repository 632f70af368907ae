SELECT month, avg(AverageTemperature) AS avg_temperature
FROM us_temperatures WHERE City = 'Las Vegas' GROUP BY month
