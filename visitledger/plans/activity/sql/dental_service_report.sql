SELECT t.hospcode, strftime(t.vstdate, '%Y-%m') AS service_month,
       count(DISTINCT t.vn) AS dental_visits,
       count(DISTINCT (t.vn, t.tmcode)) FILTER (t.tmcode IS NOT NULL) AS treatments,
       count(DISTINCT t.vn) FILTER (c.treatment IN ('y', 'Y')) AS treated_visits,
       dental_visits - count(DISTINCT t.vn)
         FILTER (coalesce(c.icd10tm_operation_code, c.icd9cm) IS NOT NULL) AS lost_visits,
       dental_visits - count(DISTINCT d.vn) AS undiagnosed_visits
FROM dtmain t
LEFT JOIN lookups c ON c.source_table = 'dttm' AND c.hospcode = t.hospcode AND c.code = t.tmcode
LEFT JOIN ovstdiag d ON d.hospcode = t.hospcode AND d.vn = t.vn AND d.icd10 <> ''
WHERE t.vn <> '' AND t.vstdate IS NOT NULL
GROUP BY 1, 2
