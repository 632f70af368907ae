SELECT cicid,
       CASE WHEN arr_day BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + arr_day END AS arrival_date,
       CASE WHEN dep_day BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + dep_day END AS departure_date,
       CASE WHEN port_label IS NOT NULL THEN string_split(port_label, ',')[1] END AS port_city,
       port_state_code
FROM arrival_ports
