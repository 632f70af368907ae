WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compared
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY compared) AS group_size,
       row_number() OVER best = 1 AS kept,
       sha256(compared) AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY compared ORDER BY chars DESC, doc_id NULLS LAST)
