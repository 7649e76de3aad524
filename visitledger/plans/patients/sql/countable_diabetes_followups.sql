-- uses: read_diagnoses
WITH RECURSIVE days AS (
  SELECT *, row_number() OVER (PARTITION BY hospcode, hn ORDER BY vstdate) AS nth
  FROM (SELECT DISTINCT hospcode, hn, vstdate FROM read_diagnoses
        WHERE diabetes AND hn <> '' AND vstdate IS NOT NULL)
), walk AS (
  SELECT *, true AS counted, vstdate AS anchor_date, 1 AS followup_no FROM days WHERE nth = 1
  UNION ALL
  SELECT d.*, d.vstdate - w.anchor_date >= 28 AS due, if(due, d.vstdate, w.anchor_date),
         w.followup_no + due::INT
  FROM walk w JOIN days d ON d.hospcode = w.hospcode AND d.hn = w.hn AND d.nth = w.nth + 1
)
SELECT * EXCLUDE (nth) FROM walk
