SELECT visa, CASE WHEN day_stayed < 0 THEN 'negative' WHEN day_stayed = 0 THEN '0'
                  WHEN day_stayed <= 3 THEN '1-3' WHEN day_stayed <= 7 THEN '4-7'
                  WHEN day_stayed <= 14 THEN '8-14' WHEN day_stayed <= 30 THEN '15-30'
                  WHEN day_stayed <= 90 THEN '31-90' WHEN day_stayed <= 180 THEN '91-180'
                  WHEN day_stayed <= 365 THEN '181-365' ELSE 'over_365' END AS bin,
       count(*) AS stays
FROM fact WHERE day_stayed IS NOT NULL GROUP BY ALL
