WITH flown AS (
  SELECT *, port_state = address AS lands FROM fact
  WHERE visa = 'Pleasure' AND model = 'Air' AND resident IS NOT NULL AND address IS NOT NULL AND port_state IS NOT NULL),
gateways AS (
  SELECT resident, address, arg_min(port_state, (-n, port_state)) AS gateway, max(n) AS gateway_tourists
  FROM (SELECT resident, address, port_state, count(*) AS n FROM flown WHERE NOT lands GROUP BY ALL) GROUP BY ALL),
carriers AS (
  SELECT resident, address, arg_min(airline, (-n, airline)) AS carrier, max(n) AS carrier_tourists
  FROM (SELECT resident, address, airline, count(*) AS n FROM flown WHERE NOT lands AND airline IS NOT NULL GROUP BY ALL) GROUP BY ALL),
routes AS (
  SELECT resident, address, count_if(lands)::BIGINT AS direct, count_if(NOT lands)::BIGINT AS indirect FROM flown GROUP BY ALL)
SELECT resident, address, direct, indirect, indirect / (direct + indirect) AS indirect_share, gateway, gateway_tourists,
       carrier, coalesce(carrier_tourists, 0) AS carrier_tourists,
       coalesce((SELECT list_sort(list(DISTINCT full_name)) FROM airline_directory WHERE code = carrier), []) AS carrier_names
FROM routes JOIN gateways USING (resident, address) LEFT JOIN carriers USING (resident, address)
