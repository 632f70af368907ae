WITH c AS (SELECT address, month, count(*) AS tourists FROM fact
           WHERE visa = 'Pleasure' AND address IS NOT NULL AND month IS NOT NULL GROUP BY address, month)
SELECT c.address, c.month, c.tourists, p.tourists AS previous, c.tourists - p.tourists AS change
FROM c LEFT JOIN c p ON p.address = c.address AND p.month = c.month - 1
