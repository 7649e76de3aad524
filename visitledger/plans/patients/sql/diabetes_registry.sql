-- uses: read_diagnoses, physicians
SELECT hospcode, hn, min(vstdate) AS first_date, max(vstdate) AS last_date,
       count(DISTINCT vstdate) AS contact_days, nullif(max(gap), 0)::INT AS longest_gap_days,
       first(upper(icd10) ORDER BY vstdate DESC, upper(icd10)) AS last_code,
       min(vstdate) FILTER (by_physician) AS physician_date,
       DATE '2025-08-31' - last_date > 90 AS overdue
FROM (
  SELECT *, vstdate - lag(vstdate) OVER (PARTITION BY hospcode, hn ORDER BY vstdate) AS gap
  FROM read_diagnoses
  LEFT JOIN (SELECT *, true AS by_physician FROM physicians) USING (hospcode, doctor)
  WHERE diabetes AND hn <> '' AND vstdate <= DATE '2025-08-31')
GROUP BY hospcode, hn
