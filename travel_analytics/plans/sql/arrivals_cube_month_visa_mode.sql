SELECT month, visa, model,
       CAST(grouping(month) + grouping(visa) + grouping(model) AS INTEGER) AS level,
       CASE WHEN grouping(month) = 1 THEN '*' ELSE 'x' END || CASE WHEN grouping(visa) = 1 THEN '*' ELSE 'x' END
         || CASE WHEN grouping(model) = 1 THEN '*' ELSE 'x' END AS rolled,
       count(*) AS arrivals
FROM fact GROUP BY CUBE (month, visa, model)
