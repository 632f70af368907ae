SELECT month, model, count(*) AS arrivals, count(*) FILTER (WHERE visa = 'Pleasure') AS tourists
FROM fact GROUP BY month, model
