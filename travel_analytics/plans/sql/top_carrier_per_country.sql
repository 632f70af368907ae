SELECT resident, sum(n)::BIGINT AS tourists, arg_min(airline, (-n, airline)) AS top_airline,
       max(n) AS top_count, max(n) / sum(n) AS top_share, count(*) AS carriers
FROM (SELECT resident, airline, count(*) AS n FROM fact
      WHERE visa = 'Pleasure' AND airline IS NOT NULL GROUP BY resident, airline)
GROUP BY resident
