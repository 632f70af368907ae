SELECT src_file, count(*) AS records,
       count(*) FILTER (WHERE matflag = 'M') AS matched,
       count(*) FILTER (WHERE depdate IS NOT NULL) AS departed,
       count(*) FILTER (WHERE matflag = 'M' AND depdate IS NULL) AS matched_without_departure,
       count(*) FILTER (WHERE depdate IS NOT NULL AND (matflag IS NULL OR matflag <> 'M')) AS departed_without_match
FROM arrival_records WHERE cicid IS NOT NULL GROUP BY src_file
