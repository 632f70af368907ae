SELECT address, resident, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT address, resident, count(*) AS count,
         row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, resident) AS rank
  FROM fact WHERE visa = 'Pleasure' AND address IS NOT NULL AND resident IS NOT NULL
  GROUP BY address, resident) WHERE rank <= 10
