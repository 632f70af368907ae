SELECT year, month, City, count(*) AS occurrences FROM us_temperatures GROUP BY year, month, City HAVING count(*) > 1
