SELECT resident, count(*) AS arrivals, count(*) FILTER (WHERE departure_date IS NULL) AS open_stays,
       count(*) FILTER (WHERE departure_date IS NULL) / count(*) AS open_share,
       count(*) FILTER (WHERE departure_date IS NULL AND DATE '2016-12-31' - arrival_date > 90) AS open_over_90
FROM fact WHERE arrival_date <= DATE '2016-12-31' GROUP BY resident
