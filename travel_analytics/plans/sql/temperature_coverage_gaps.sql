WITH r AS (SELECT City, year * 12 + month - 1 AS ym, AverageTemperature FROM us_temperatures WHERE City IS NOT NULL),
     s AS (SELECT City, min(ym) AS lo, max(ym) AS hi FROM r GROUP BY City),
     m AS (SELECT City, unnest(range(lo, hi + 1)) AS ym FROM s)
SELECT City, CAST(floor(ym / 12) AS INTEGER) AS year, CAST(ym % 12 + 1 AS INTEGER) AS month FROM m
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.City = m.City AND r.ym = m.ym AND r.AverageTemperature IS NOT NULL)
