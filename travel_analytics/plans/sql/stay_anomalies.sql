SELECT kind, month, count(*) AS records FROM (
  SELECT 'negative_stay' AS kind, month FROM fact WHERE day_stayed < 0
  UNION ALL SELECT 'open_stay', month FROM fact WHERE departure_date IS NULL AND day_stayed IS NULL
  UNION ALL SELECT 'undated_departure', month FROM fact WHERE day_stayed IS NOT NULL AND departure_date IS NULL
  UNION ALL SELECT 'long_stay', month FROM fact WHERE day_stayed > 365)
GROUP BY kind, month
