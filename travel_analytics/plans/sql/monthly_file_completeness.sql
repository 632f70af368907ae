SELECT e.src_file, CAST(e.month AS INTEGER) AS month, coalesce(s.rows, 0) AS rows, coalesce(s.null_ids, 0) AS null_ids,
       coalesce(s.rows, 0) > 0 AS present
FROM (SELECT 'i94_' || m || '16_sub.sas7bdat' AS src_file, i AS month
      FROM (SELECT unnest(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']) AS m,
                   unnest(range(1, 13)) AS i)) e
LEFT JOIN (SELECT src_file, count(*) AS rows, count(*) FILTER (WHERE cicid IS NULL) AS null_ids
           FROM arrival_records GROUP BY src_file) s ON s.src_file = e.src_file
