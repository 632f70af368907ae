WITH c AS (SELECT address, month, count(*) AS tourists FROM fact
           WHERE visa = 'Pleasure' AND address IS NOT NULL AND month IS NOT NULL GROUP BY address, month)
SELECT address, month, tourists,
       CAST(sum(tourists) OVER (PARTITION BY address ORDER BY month) AS BIGINT) AS cumulative,
       sum(tourists) OVER (PARTITION BY address ORDER BY month) / sum(tourists) OVER (PARTITION BY address) AS year_share
FROM c
