SELECT column_name,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_cells,
       coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empty_cells,
       count(cell) AS distinct_values, max(length(cell))::INT AS max_chars,
       coalesce(sum(n) FILTER (regexp_full_match(cell, '\d+')), 0)::BIGINT AS digit_cells,
       coalesce(sum(n) FILTER (regexp_matches(cell, '[\r\n]')), 0)::BIGINT AS multiline_cells,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE export_inbox) OFFSET 3)
LEFT JOIN (
  SELECT column_name, cell, count(*) AS n
  FROM export_inbox
  UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (file_id, row_no, received_at))))
  GROUP BY ALL) USING (column_name)
GROUP BY ALL
