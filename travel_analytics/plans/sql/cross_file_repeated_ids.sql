WITH f AS (SELECT src_file, list_position(['i94_jan16_sub.sas7bdat','i94_feb16_sub.sas7bdat','i94_mar16_sub.sas7bdat',
             'i94_apr16_sub.sas7bdat','i94_may16_sub.sas7bdat','i94_jun16_sub.sas7bdat','i94_jul16_sub.sas7bdat',
             'i94_aug16_sub.sas7bdat','i94_sep16_sub.sas7bdat','i94_oct16_sub.sas7bdat','i94_nov16_sub.sas7bdat',
             'i94_dec16_sub.sas7bdat'], src_file) AS file_no, cicid FROM arrival_records WHERE cicid IS NOT NULL)
SELECT cicid, count(DISTINCT src_file) AS files, count(*) AS rows, arg_min(src_file, file_no) AS first_file,
       arg_max(src_file, file_no) AS last_file
FROM f GROUP BY cicid HAVING count(DISTINCT src_file) >= 2
