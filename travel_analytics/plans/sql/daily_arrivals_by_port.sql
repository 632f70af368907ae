SELECT port_city, port_state, arrival_date, count(*) AS arrivals, count(*) FILTER (WHERE visa = 'Pleasure') AS tourists
FROM fact WHERE arrival_date IS NOT NULL GROUP BY port_city, port_state, arrival_date
