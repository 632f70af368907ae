SELECT address, month, count(*) AS tourists FROM fact WHERE visa = 'Pleasure' GROUP BY address, month
