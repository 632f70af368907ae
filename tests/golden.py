"""Small hand-made inputs with known answers. Every value here is made up for the tests."""

import datetime as dt

D = dt.date

# A code-list file with five sections. Made up for the tests: a repeated code
# (the later line wins), an apostrophe inside a label, a label holding '=',
# port labels with two commas, a space before the comma, no comma, trailing
# blanks and an undecodable state part, and the visa list inside a comment.
LABEL_TEXT = """value i94cntyl
   101 = 'NORTHLAND'
   102 = 'OLD NAME'
   102 = 'SOUTHLAND'
   103 = 'COTE D'OR'
   104 = 'A=B' ;
value $i94prtl
   'LVG' = 'LAS VEGAS, NV   '
   'RNO' = 'RENO , NV'
   'LOS' = 'LOS ANGELES, CA'
   'MUL' = 'PIER 4, HARBOR, NY'
   'SUF' = 'DESERT FIELD, NV #2'
   'XXX' = 'UNKNOWN'
;
value i94model
   1 = 'Air'
   2 = 'Sea'
   3 = 'Land'
   9 = 'Not reported' ;
value i94addrl
   'NV'='NEVADA'
   'CA'='CALIFORNIA'
   'NY'='NEW YORK' ;
/* I94VISA 0 = heading line, skipped
   1 = Business
   2 = Pleasure
   3 = Student
*/ ;
"""

EXPECTED_LABELS = {
    ("i94cntyl", "101", "NORTHLAND"),
    ("i94cntyl", "102", "SOUTHLAND"),
    ("i94cntyl", "103", "COTE DOR"),
    ("i94prtl", "LVG", "LAS VEGAS, NV"),
    ("i94prtl", "RNO", "RENO , NV"),
    ("i94prtl", "LOS", "LOS ANGELES, CA"),
    ("i94prtl", "MUL", "PIER 4, HARBOR, NY"),
    ("i94prtl", "SUF", "DESERT FIELD, NV #2"),
    ("i94prtl", "XXX", "UNKNOWN"),
    ("i94model", "1", "Air"),
    ("i94model", "2", "Sea"),
    ("i94model", "3", "Land"),
    ("i94model", "9", "Not reported"),
    ("i94addrl", "NV", "NEVADA"),
    ("i94addrl", "CA", "CALIFORNIA"),
    ("i94addrl", "NY", "NEW YORK"),
    ("I94VISA", "1", "Business"),
    ("I94VISA", "2", "Pleasure"),
    ("I94VISA", "3", "Student"),
}

RAW_SCHEMA = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, depdate double, i94mode double, i94addr string, i94bir double, i94visa double, "
    "gender string, airline string, src_file string"
)

MONTH_FILES = {1: "i94_jan16_sub.sas7bdat", 2: "i94_feb16_sub.sas7bdat", 4: "i94_apr16_sub.sas7bdat",
               12: "i94_dec16_sub.sas7bdat"}

# Made-up arrival records, one per case a..j.
RAW_ROWS = [
    (1.0, 2016.0, 4.0, 102.0, 101.0, "LVG", 20545.0, 20552.0, 1.0, "NV", 30.0, 2.0, "F", "A1"),
    (2.0, 2016.0, 2.0, 101.0, 102.0, "RNO", 20513.0, None, 1.0, None, 41.0, 2.0, "M", "A2"),
    (3.0, 2016.0, 4.0, 101.0, 101.0, "LOS", 20545.0, 20544.0, 1.0, "NV", 25.0, 2.0, "F", "A1"),
    (4.0, 2016.0, 1.0, 101.0, 103.0, "MUL", 20454.9, 20456.1, 2.0, None, 52.7, 1.0, "M", None),
    (5.0, 2016.0, 12.0, 101.0, 104.0, "ZZZ", 20819.0, 20820.0, 7.0, "QQ", 19.0, 3.0, None, "A3"),
    (6.0, 2016.0, 4.0, None, None, "XXX", None, 20550.0, None, None, None, None, None, None),
    (7.0, 2016.0, 4.0, 101.0, 101.0, "SUF", 20545.0, 3000000.0, 9.0, None, 60.0, 2.0, "M", "A1"),
    (8.0, 2016.0, 4.0, 101.0, 102.0, "LVG", 20545.0, 20545.0, 3.0, "CA", 35.0, 2.0, "F", None),
    (1.0, 2016.0, 1.0, 101.0, 101.0, None, 20454.0, 20455.0, 1.0, "NY", 30.0, 1.0, "F", "A1"),
    (None, 2016.0, 4.0, 101.0, 101.0, "LVG", 20545.0, 20546.0, 1.0, "NV", 44.0, 2.0, "M", "A1"),
]

EXPECTED_FACT = [
    (1, 2016, 4, "LAS VEGAS", "NEVADA", "Air", "NEVADA", "NORTHLAND", 30, "F", "Pleasure", "A1", 7, D(2016, 4, 1), D(2016, 4, 8)),
    (2, 2016, 2, "RENO ", "NEVADA", "Air", "NEVADA", "SOUTHLAND", 41, "M", "Pleasure", "A2", None, D(2016, 2, 29), None),
    (3, 2016, 4, "LOS ANGELES", "CALIFORNIA", "Air", "NEVADA", "NORTHLAND", 25, "F", "Pleasure", "A1", -1, D(2016, 4, 1), D(2016, 3, 31)),
    (4, 2016, 1, "PIER 4", "HARBOR", "Sea", "HARBOR", "COTE DOR", 52, "M", "Business", None, 1, D(2016, 1, 1), D(2016, 1, 3)),
    (5, 2016, 12, "ZZZ", None, "7", "QQ", "104", 19, None, "Student", "A3", 1, D(2016, 12, 31), D(2017, 1, 1)),
    (6, 2016, 4, "UNKNOWN", None, None, None, None, None, None, None, None, None, None, D(2016, 4, 6)),
    (7, 2016, 4, "DESERT FIELD", "NV #2", "Not reported", "NV #2", "NORTHLAND", 60, "M", "Pleasure", "A1", 2979455, D(2016, 4, 1), None),
    (8, 2016, 4, "LAS VEGAS", "NEVADA", "Land", "CALIFORNIA", "SOUTHLAND", 35, "F", "Pleasure", None, 0, D(2016, 4, 1), D(2016, 4, 1)),
    (1, 2016, 1, None, None, "Air", "NEW YORK", "NORTHLAND", 30, "F", "Business", "A1", 1, D(2016, 1, 1), D(2016, 1, 2)),
]

# A made-up temperature export: a row before the cut-off, the boundary date,
# a NULL temperature, one city name at two places, another country and a bad date.
TEMPERATURE_CSV = """dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude
1999-12-01,5.0,0.2,Las Vegas,United States,36.0N,115.0W
2000-01-01,8.0,0.2,Las Vegas,United States,36.0N,115.0W
2000-02-01,10.0,0.2,Las Vegas,United States,36.0N,115.0W
2000-04-01,18.0,0.2,Las Vegas,United States,36.0N,115.0W
2001-04-01,22.0,0.2,Las Vegas,United States,36.0N,115.0W
2002-04-01,,,Las Vegas,United States,36.0N,115.0W
2000-04-01,9.0,0.3,Twin City,United States,40.0N,90.0W
2000-04-01,12.0,0.3,Twin City,United States,42.0N,72.0W
2000-04-01,30.0,0.3,Las Vegas,Otherland,15.0N,88.0W
not-a-date,99.0,0.2,Las Vegas,United States,36.0N,115.0W
"""

EXPECTED_TEMPERATURES = [
    (2000, 1, "Las Vegas", 8.0),
    (2000, 2, "Las Vegas", 10.0),
    (2000, 4, "Las Vegas", 18.0),
    (2001, 4, "Las Vegas", 22.0),
    (2002, 4, "Las Vegas", None),
    (2000, 4, "Twin City", 9.0),
    (2000, 4, "Twin City", 12.0),
]

AIRLINE_SCHEMA = "id bigint, full_name string, code string, country string, active string, finantial string"

# A made-up airline directory: one code held by two airlines, one airline without a code.
AIRLINE_ROWS = [
    (1, "Alpha Air", "A1", "NORTHLAND", "Y", None),
    (2, "Alpha Cargo", "A1", "SOUTHLAND", "Y", None),
    (3, "Gamma Air", "A3", "NORTHLAND", "Y", None),
    (4, "No Code Air", None, "SOUTHLAND", "N", None),
]


def label_lines(spark, text=LABEL_TEXT):
    rows = [(i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_no bigint, text string")


def raw_records(spark, rows=RAW_ROWS):
    full = [(*r, MONTH_FILES.get(int(r[2]), "i94_apr16_sub.sas7bdat")) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def airline_directory(spark):
    return spark.createDataFrame(AIRLINE_ROWS, AIRLINE_SCHEMA)


def temperature_rows(spark, tmp_dir):
    import os

    path = os.path.join(tmp_dir, "temperatures.csv")
    with open(path, "w") as f:
        f.write(TEMPERATURE_CSV)
    return path
