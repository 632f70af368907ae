SELECT address, count(*) AS stays, avg(day_stayed) AS mean_days, CAST(sum(day_stayed) AS BIGINT) AS total_days,
       avg(CASE WHEN day_stayed > 30 THEN 1.0 ELSE 0.0 END) AS share_over_30
FROM fact WHERE visa = 'Pleasure' AND day_stayed >= 0 GROUP BY address
