SELECT c.port_state, c.airline, c.tourists,
       c.tourists / sum(c.tourists) OVER (PARTITION BY c.port_state) AS share,
       coalesce(n.names, []::VARCHAR[]) AS names
FROM (SELECT port_state, airline, count(*) AS tourists FROM fact
      WHERE visa = 'Pleasure' AND port_state IS NOT NULL AND airline IS NOT NULL GROUP BY port_state, airline) c
LEFT JOIN (SELECT code, list_sort(list_distinct(list(full_name))) AS names
           FROM airline_directory WHERE code IS NOT NULL GROUP BY code) n ON n.code = c.airline
