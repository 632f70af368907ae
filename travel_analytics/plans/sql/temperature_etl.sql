SELECT * FROM us_temperatures
