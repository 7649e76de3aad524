-- uses: inbox_conform
SELECT file_id, column_name, count(*) AS n_rows, count(*) FILTER (NOT accepted) AS rejected_rows,
       min(row_no) AS first_row_no
FROM (SELECT *, unnest(string_split(problems, ',')) AS column_name FROM inbox_conform)
GROUP BY ALL
