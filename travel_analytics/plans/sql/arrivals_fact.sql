-- The arrivals fact: numeric codes truncated to integer text, six whole-value
-- decodes that pass unmapped codes through, the port label split on commas,
-- the address filled from the port's state, day numbers turned into dates.
arrival_raw AS (
    SELECT *,
           CAST(TRY_CAST(trunc(i94res) AS INTEGER) AS VARCHAR) AS res_code,
           CAST(TRY_CAST(trunc(i94mode) AS INTEGER) AS VARCHAR) AS mode_code,
           CAST(TRY_CAST(trunc(i94visa) AS INTEGER) AS VARCHAR) AS visa_code,
           TRY_CAST(trunc(arrdate) AS INTEGER) AS arr_day,
           TRY_CAST(trunc(depdate) AS INTEGER) AS dep_day
    FROM arrival_records
    WHERE cicid IS NOT NULL
),
arrival_decoded AS (
    SELECT r.*,
           coalesce(cn.label, r.res_code) AS resident,
           coalesce(md.label, r.mode_code) AS model,
           coalesce(vs.label, r.visa_code) AS visa,
           coalesce(pt.label, r.i94port) AS port_label,
           coalesce(ad.label, r.i94addr) AS address_label
    FROM arrival_raw r
    LEFT JOIN (SELECT code, label FROM code_labels WHERE section = 'i94cntyl') cn ON cn.code = r.res_code
    LEFT JOIN (SELECT code, label FROM code_labels WHERE section = 'i94model') md ON md.code = r.mode_code
    LEFT JOIN (SELECT code, label FROM code_labels WHERE section = 'I94VISA') vs ON vs.code = r.visa_code
    LEFT JOIN (SELECT code, label FROM code_labels WHERE section = 'i94prtl') pt ON pt.code = r.i94port
    LEFT JOIN (SELECT code, label FROM code_labels WHERE section = 'i94addrl') ad ON ad.code = r.i94addr
),
arrival_ports AS (
    SELECT d.*,
           regexp_replace(string_split(d.port_label, ',')[2],
                          '^[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+|[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+$', '', 'g') AS port_state_code
    FROM arrival_decoded d
),
fact_with_source AS (
    SELECT TRY_CAST(trunc(p.cicid) AS INTEGER) AS id,
           TRY_CAST(trunc(p.i94yr) AS INTEGER) AS year,
           TRY_CAST(trunc(p.i94mon) AS INTEGER) AS month,
           CASE WHEN p.port_label IS NOT NULL THEN string_split(p.port_label, ',')[1] END AS port_city,
           coalesce(ps.label, p.port_state_code) AS port_state,
           p.model,
           coalesce(p.address_label, coalesce(ps.label, p.port_state_code)) AS address,
           p.resident,
           TRY_CAST(trunc(p.i94bir) AS INTEGER) AS age,
           p.gender,
           p.visa,
           p.airline,
           TRY_CAST(trunc(p.depdate - p.arrdate) AS INTEGER) AS day_stayed,
           CASE WHEN p.arr_day BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + p.arr_day END AS arrival_date,
           CASE WHEN p.dep_day BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + p.dep_day END AS departure_date,
           p.src_file, p.i94addr, p.visatype, p.dtaddto
    FROM arrival_ports p
    LEFT JOIN (SELECT code, label FROM code_labels WHERE section = 'i94addrl') ps ON ps.code = p.port_state_code
),
fact AS (
    SELECT id, year, month, port_city, port_state, model, address, resident, age, gender, visa, airline,
           day_stayed, arrival_date, departure_date
    FROM fact_with_source
)
