SELECT visa, CAST(isodow(arrival_date) AS INTEGER) AS weekday, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY visa) AS share
FROM fact WHERE arrival_date IS NOT NULL GROUP BY visa, isodow(arrival_date)
