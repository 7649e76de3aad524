-- uses: accepted_rows
WITH sent AS (
  SELECT hospcode, start_date, stop_date, export_stamp, vn, price,
         (date_serv, price, diag_codes, pdx_codes, procedure_codes) AS content,
         dense_rank() OVER (PARTITION BY hospcode, start_date, stop_date ORDER BY export_stamp)
           AS nth
  FROM accepted_rows
  QUALIFY 1 = row_number() OVER (PARTITION BY hospcode, start_date, stop_date, export_stamp, vn
                                 ORDER BY file_id DESC, row_no DESC)
), steps AS (
  SELECT *, lag(export_stamp) OVER (PARTITION BY hospcode, start_date, stop_date ORDER BY nth)
              AS previous_stamp
  FROM (SELECT DISTINCT hospcode, start_date, stop_date, nth, export_stamp FROM sent)
), differences AS (
  SELECT hospcode, start_date, stop_date, nth, vn, earlier.price AS old_price,
         later.price AS new_price,
         CASE WHEN earlier.export_stamp IS NULL THEN 'added'
              WHEN later.export_stamp IS NULL THEN 'removed' ELSE 'changed' END AS change_type
  FROM sent later
  FULL JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM sent) earlier
    USING (hospcode, start_date, stop_date, nth, vn)
  WHERE earlier.content IS DISTINCT FROM later.content
)
SELECT hospcode, start_date, stop_date, export_stamp, vn, previous_stamp, change_type, old_price,
       new_price
FROM differences JOIN steps USING (hospcode, start_date, stop_date, nth)
WHERE nth > 1
