SELECT port_city, port_state, count(*) AS arrivals, count(*) / (SELECT count(*) FROM fact) AS share
FROM fact GROUP BY port_city, port_state
ORDER BY arrivals DESC, port_city ASC NULLS LAST, port_state ASC NULLS LAST LIMIT 20
