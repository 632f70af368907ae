WITH a AS (
  SELECT resident, departure_date,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until
  FROM fact_with_source)
SELECT resident, count(*) AS admitted,
       count(*) FILTER (WHERE departure_date > until) AS overstayed,
       count(*) FILTER (WHERE departure_date IS NULL AND until < DATE '2016-12-31') AS open_past_due,
       (count(*) FILTER (WHERE departure_date > until) + count(*) FILTER (WHERE departure_date IS NULL AND until < DATE '2016-12-31')) / count(*) AS overstay_share,
       avg(CASE WHEN departure_date > until THEN departure_date - until END) AS mean_overstay_days
FROM a WHERE until IS NOT NULL GROUP BY resident
