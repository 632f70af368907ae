-- Code lists extracted from the code-list file, stated directly on the whole text:
-- each section runs from the first occurrence of its name to the next ';', the
-- name's line is skipped, apostrophes are deleted and lines with exactly one '='
-- give (code, label), stripped; the later line wins for a repeated code.
label_file AS (
    SELECT string_agg(text, chr(10) ORDER BY line_no) AS body FROM label_lines
),
label_sections AS (
    SELECT s.section, substr(f.body, instr(f.body, s.section)) AS rest
    FROM label_file f,
         (VALUES ('i94cntyl'), ('i94prtl'), ('i94model'), ('i94addrl'), ('I94VISA')) AS s(section)
    WHERE instr(f.body, s.section) > 0
),
label_bodies AS (
    SELECT section, string_split(substr(rest, 1, instr(rest, ';') - 1), chr(10)) AS lines
    FROM label_sections
    WHERE instr(rest, ';') > 0
),
label_entries AS (
    SELECT section, i, string_split(replace(lines[i], '''', ''), '=') AS parts
    FROM (SELECT section, lines, generate_subscripts(lines, 1) AS i FROM label_bodies)
    WHERE i > 1
),
code_labels AS (
    SELECT section,
           regexp_replace(parts[1], '^[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+|[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+$', '', 'g') AS code,
           arg_max(regexp_replace(parts[2], '^[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+|[\s\x0b\x1c-\x1f\x85\xa0\p{Zs}]+$', '', 'g'), i) AS label
    FROM label_entries
    WHERE len(parts) = 2
    GROUP BY 1, 2
)
