SELECT visa, count(*) AS stays, avg(day_stayed) AS mean_days, min(day_stayed) AS min_days,
       max(day_stayed) AS max_days, CAST(quantile_disc(day_stayed, 0.5) AS INTEGER) AS median_days
FROM fact WHERE day_stayed >= 0 GROUP BY visa
