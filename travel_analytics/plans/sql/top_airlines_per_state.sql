SELECT port_state, airline, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT port_state, airline, count(*) AS count,
         row_number() OVER (PARTITION BY port_state ORDER BY count(*) DESC, airline) AS rank
  FROM fact WHERE visa = 'Pleasure' AND port_state IS NOT NULL AND airline IS NOT NULL
  GROUP BY port_state, airline) WHERE rank <= 20
