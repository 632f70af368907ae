SELECT id, count(*) AS occurrences FROM fact GROUP BY id HAVING count(*) > 1
