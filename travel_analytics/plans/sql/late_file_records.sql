SELECT src_file, CAST(year(a) AS INTEGER) AS arrival_year, CAST(month(a) AS INTEGER) AS arrival_month, count(*) AS records
FROM (SELECT src_file, i94yr, i94mon,
             CASE WHEN arr_day BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + arr_day END AS a
      FROM arrival_raw WHERE arrdate IS NOT NULL)
WHERE TRY_CAST(trunc(i94mon) AS INTEGER) BETWEEN 1 AND 12
  AND year(a) * 12 + month(a) < TRY_CAST(trunc(i94yr) AS INTEGER) * 12 + TRY_CAST(trunc(i94mon) AS INTEGER)
GROUP BY ALL
