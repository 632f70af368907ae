SELECT resident, count(*) AS count
FROM fact WHERE visa = 'Pleasure' AND address = 'NEVADA' AND port_state IS NOT NULL AND port_state <> 'NEVADA'
GROUP BY resident
