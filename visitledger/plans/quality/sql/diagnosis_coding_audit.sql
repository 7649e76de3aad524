-- uses: first_dated_visits, read_diagnoses
SELECT hospcode, service_month, count(*) AS visits,
       count(*) FILTER (codes = 0) AS no_diagnosis,
       count(*) FILTER (codes > 0 AND principals = 0) AS no_principal,
       count(*) FILTER (principals > 1) AS several_principals,
       count(*) FILTER (bad > 0) AS malformed,
       count(*) FILTER (principals = 1 AND bad = 0) AS clean
FROM (
  SELECT hospcode, vn, service_month, count(icd10) AS codes,
         count(DISTINCT icd10) FILTER (principal) AS principals,
         count(*) FILTER (NOT regexp_full_match(icd10, '[A-Z][0-9]{2,4}')) AS bad
  FROM first_dated_visits LEFT JOIN (FROM read_diagnoses WHERE icd10 <> '') USING (hospcode, vn)
  GROUP BY ALL)
GROUP BY ALL
