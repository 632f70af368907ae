SELECT id, year, month, port_city, port_state, model, address, resident, age, gender, visa, airline,
       day_stayed, arrival_date, departure_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
        list_position(['i94_jan16_sub.sas7bdat','i94_feb16_sub.sas7bdat','i94_mar16_sub.sas7bdat',
             'i94_apr16_sub.sas7bdat','i94_may16_sub.sas7bdat','i94_jun16_sub.sas7bdat','i94_jul16_sub.sas7bdat',
             'i94_aug16_sub.sas7bdat','i94_sep16_sub.sas7bdat','i94_oct16_sub.sas7bdat','i94_nov16_sub.sas7bdat',
             'i94_dec16_sub.sas7bdat'], src_file) DESC NULLS LAST,
        arrival_date DESC NULLS LAST, departure_date DESC NULLS LAST,
        year ASC NULLS FIRST, month ASC NULLS FIRST, port_city ASC NULLS FIRST, port_state ASC NULLS FIRST,
        model ASC NULLS FIRST, address ASC NULLS FIRST, resident ASC NULLS FIRST, age ASC NULLS FIRST,
        gender ASC NULLS FIRST, visa ASC NULLS FIRST, airline ASC NULLS FIRST, day_stayed ASC NULLS FIRST) AS rn
      FROM fact_with_source)
WHERE rn = 1
