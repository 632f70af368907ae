SELECT resident, port_city, port_state, tourists, carriers,
       CAST(row_number() OVER (ORDER BY tourists DESC, resident ASC NULLS LAST, port_city ASC NULLS LAST,
                               port_state ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT resident, port_city, port_state, count(*) AS tourists, count(DISTINCT airline) AS carriers
      FROM fact WHERE visa = 'Pleasure' AND model = 'Air' AND resident IS NOT NULL AND port_city IS NOT NULL
      GROUP BY resident, port_city, port_state)
ORDER BY tourists DESC, resident ASC NULLS LAST, port_city ASC NULLS LAST, port_state ASC NULLS LAST
LIMIT 50
