SELECT t.hospcode, 'dental' AS source,
       CASE WHEN c.code IS NULL THEN 'uncatalogued'
            WHEN c.icd10tm_operation_code <> '' THEN 'catalogue_icd10'
            WHEN c.icd10tm_operation_code = '' OR c.icd9cm = '' THEN 'empty'
            WHEN c.icd9cm <> '' THEN 'catalogue_icd9' ELSE 'none' END AS code_source,
       count(*) AS n_rows
FROM dtmain t
LEFT JOIN lookups c ON c.source_table = 'dttm' AND c.hospcode = t.hospcode AND c.code = t.tmcode
GROUP BY ALL
UNION ALL
SELECT o.hospcode, 'eroper',
       CASE WHEN c.icd9cm <> '' THEN 'catalogue_icd9' WHEN o.icd9 <> '' THEN 'keyed_icd9'
            WHEN c.icd10tm <> '' THEN 'catalogue_icd10'
            WHEN a.icd10tm_operation_code <> '' THEN 'area_icd10' ELSE 'none' END,
       count(*)
FROM doctor_operation o
LEFT JOIN lookups c
  ON c.source_table = 'er_oper_code' AND c.hospcode = o.hospcode AND c.er_oper_code = o.er_oper_code
LEFT JOIN lookups a
  ON a.source_table = 'er_oper_code_area' AND a.hospcode = o.hospcode
 AND a.er_oper_code_area_id = o.er_oper_code_area_id
GROUP BY ALL
