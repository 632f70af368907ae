SELECT airline, count(*) AS arrivals, count(*) FILTER (WHERE visa = 'Pleasure') AS tourists
FROM fact WHERE airline IS NOT NULL
  AND airline NOT IN (SELECT code FROM airline_directory WHERE code IS NOT NULL)
GROUP BY airline
