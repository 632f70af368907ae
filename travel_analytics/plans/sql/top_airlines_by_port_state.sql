SELECT t.airline, t.count, a.full_name, a.country
FROM (SELECT airline, count(id) AS count FROM fact
      WHERE visa = 'Pleasure' AND port_state = 'NEVADA'
      GROUP BY airline ORDER BY count DESC, airline ASC NULLS LAST LIMIT 20) t
JOIN airline_directory a ON a.code = t.airline
ORDER BY t.count DESC, t.airline, a.full_name, a.country
