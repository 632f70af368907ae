SELECT port_state, address, count(*) AS arrivals, count(*) FILTER (WHERE visa = 'Pleasure') AS tourists,
       count(*) / sum(count(*)) OVER (PARTITION BY port_state) AS share_of_entry
FROM fact GROUP BY port_state, address
