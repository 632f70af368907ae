SELECT resident,
       count(*) FILTER (WHERE address = 'NEVADA') AS staying,
       count(*) FILTER (WHERE port_state = 'NEVADA') AS entering,
       count(*) FILTER (WHERE address = 'NEVADA') - count(*) FILTER (WHERE port_state = 'NEVADA') AS gap
FROM fact WHERE visa = 'Pleasure' AND (address = 'NEVADA' OR port_state = 'NEVADA')
GROUP BY resident
