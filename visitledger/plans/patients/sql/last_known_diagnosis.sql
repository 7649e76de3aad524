-- uses: read_diagnoses
WITH principals AS (FROM read_diagnoses WHERE principal AND icd10 <> '')
SELECT v.hospcode, v.vn, v.hn, v.vstdate, e.icd10 AS last_icd10, e.vstdate AS last_date,
       (v.vstdate - e.vstdate)::INT AS days_before
FROM ovst v
ANTI JOIN principals own ON own.hospcode = v.hospcode AND own.vn = v.vn
LEFT JOIN principals e
  ON e.hospcode = v.hospcode AND e.hn = v.hn AND e.vstdate BETWEEN v.vstdate - 180 AND v.vstdate - 1
WHERE v.hospcode <> '' AND v.vn <> '' AND v.hn <> '' AND v.vstdate IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY v.hospcode, v.vn, v.hn, v.vstdate
                               ORDER BY e.vstdate DESC, e.icd10)
