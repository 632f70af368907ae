SELECT resident, visatype, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY resident) AS share
FROM fact_with_source
GROUP BY resident, visatype
