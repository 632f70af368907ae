-- The US temperature table: dates that are exactly yyyy-MM-dd and real days,
-- on or after 2000-01-01, country 'United States' matched exactly.
temperature_parsed AS (
    SELECT CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) END AS d,
           AverageTemperature, City, Country
    FROM city_temperatures
),
us_temperatures AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, City, AverageTemperature
    FROM temperature_parsed
    WHERE d >= DATE '2000-01-01' AND Country = 'United States'
)
