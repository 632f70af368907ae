WITH r AS (SELECT *, TRY_CAST(trunc(arrdate) AS INTEGER) AS a_day, TRY_CAST(trunc(depdate) AS INTEGER) AS d_day
           FROM arrival_records),
     d AS (SELECT *, CASE WHEN a_day BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + a_day END AS a,
                     CASE WHEN d_day BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + d_day END AS dd
           FROM r)
SELECT cicid, src_file, 'null_id' AS rule FROM d WHERE cicid IS NULL
UNION ALL SELECT cicid, src_file, 'month_range' FROM d WHERE i94mon NOT IN (1,2,3,4,5,6,7,8,9,10,11,12)
UNION ALL SELECT cicid, src_file, 'late_arrival' FROM d WHERE a IS NOT NULL AND (year(a) <> i94yr OR month(a) <> i94mon)
UNION ALL SELECT cicid, src_file, 'no_arrival' FROM d WHERE arrdate IS NULL
UNION ALL SELECT cicid, src_file, 'departure_before_arrival' FROM d WHERE depdate < arrdate
UNION ALL SELECT cicid, src_file, 'date_range' FROM d WHERE (arrdate IS NOT NULL AND a IS NULL) OR (depdate IS NOT NULL AND dd IS NULL)
UNION ALL SELECT cicid, src_file, 'age_range' FROM d WHERE i94bir < 0 OR i94bir > 120
UNION ALL SELECT cicid, src_file, 'unknown_port' FROM d WHERE i94port IS NOT NULL
  AND i94port NOT IN (SELECT code FROM code_labels WHERE section = 'i94prtl')
UNION ALL SELECT cicid, src_file, 'unknown_state' FROM d WHERE i94addr IS NOT NULL
  AND i94addr NOT IN (SELECT code FROM code_labels WHERE section = 'i94addrl')
