SELECT f.*, a.pick.full_name AS airline_name, a.pick.country AS airline_country
FROM fact f
LEFT JOIN (SELECT code, arg_min({'full_name': full_name, 'country': country}, (active <> 'Y', id)) AS pick
           FROM airline_directory WHERE code IS NOT NULL GROUP BY code) a ON a.code = f.airline
