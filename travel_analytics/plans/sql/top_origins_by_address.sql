SELECT resident, count(id) AS count
FROM fact WHERE visa = 'Pleasure' AND address = 'NEVADA'
GROUP BY resident ORDER BY count DESC, resident ASC NULLS LAST LIMIT 10
