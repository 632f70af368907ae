SELECT count(*) AS records, count(*) FILTER (WHERE i94addr IS NULL) AS missing_before,
       count(*) FILTER (WHERE address IS NULL) AS missing_after,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE i94addr IS NULL) / count(*) END AS rate_before,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE address IS NULL) / count(*) END AS rate_after
FROM fact_with_source
