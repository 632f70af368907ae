SELECT c.avg_temperature, m.count
FROM (SELECT month, count(id) AS count FROM fact WHERE visa = 'Pleasure' AND address = 'NEVADA' GROUP BY month) m
JOIN (SELECT month, avg(AverageTemperature) AS avg_temperature FROM us_temperatures
      WHERE City = 'Las Vegas' GROUP BY month) c ON c.month = m.month
ORDER BY c.avg_temperature ASC NULLS FIRST, m.count
