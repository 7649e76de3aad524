-- uses: read_diagnoses
WITH contacts AS (
  SELECT hospcode, hn, category, vstdate, min(vn) AS vn
  FROM read_diagnoses
  WHERE principal AND vstdate IS NOT NULL AND hn <> '' AND vn <> '' AND category <> ''
  GROUP BY ALL
)
SELECT c.*, e.vstdate AS previous_date, e.vn AS previous_vn,
       (c.vstdate - e.vstdate)::INT AS gap_days
FROM contacts c
ASOF JOIN contacts e
  ON c.hospcode = e.hospcode AND c.hn = e.hn AND c.category = e.category AND c.vstdate > e.vstdate
WHERE gap_days <= 7
