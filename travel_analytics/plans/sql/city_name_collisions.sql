SELECT City, count(DISTINCT (Latitude, Longitude)) AS places,
       count(DISTINCT lower(regexp_replace(Country, '^[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+|[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+$', '', 'g'))) AS countries
FROM city_temperatures WHERE City IS NOT NULL GROUP BY City HAVING count(DISTINCT (Latitude, Longitude)) >= 2
