SELECT port_city, port_state, arg_min(arrival_date, (-n, arrival_date)) AS peak_date, max(n) AS peak_arrivals,
       count(*) AS days, sum(n) / count(*) AS mean_daily
FROM (SELECT port_city, port_state, arrival_date, count(*) AS n FROM fact
      WHERE arrival_date IS NOT NULL GROUP BY port_city, port_state, arrival_date)
GROUP BY port_city, port_state
