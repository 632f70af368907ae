WITH a AS (SELECT port_city, port_state, CAST(year(arrival_date) AS INTEGER) AS year,
                  CAST(month(arrival_date) AS INTEGER) AS month, count(*) AS tourists
           FROM fact WHERE visa = 'Pleasure' AND port_city IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL),
     w AS (SELECT lower(regexp_replace(City, '^[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+|[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+$', '', 'g')) AS k,
                  year, month, avg(AverageTemperature) AS temperature
           FROM us_temperatures WHERE AverageTemperature IS NOT NULL AND City IS NOT NULL GROUP BY ALL)
SELECT a.port_city, a.port_state, a.year, a.month, a.tourists, w.temperature
FROM a JOIN w ON w.k = lower(regexp_replace(a.port_city, '^[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+|[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+$', '', 'g'))
 AND w.year = a.year AND w.month = a.month
