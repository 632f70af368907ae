SELECT resident, CAST(floor(age / 10) * 10 AS INTEGER) AS band, count(*) AS tourists,
       count(*) / sum(count(*)) OVER (PARTITION BY resident) AS share
FROM fact WHERE visa = 'Pleasure' AND age BETWEEN 0 AND 119 GROUP BY resident, floor(age / 10)
