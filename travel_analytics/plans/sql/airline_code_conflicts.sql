SELECT code, count(*) AS airlines, count(*) FILTER (WHERE active = 'Y') AS active_airlines
FROM airline_directory WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2
