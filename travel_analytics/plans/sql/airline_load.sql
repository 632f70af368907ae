SELECT id, full_name, code, country, finantial FROM airline_directory
