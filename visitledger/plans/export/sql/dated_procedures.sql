-- Dental and general procedures of all dates.
SELECT t.hospcode, t.vn, t.vstdate, t.doctor,
       coalesce(c.icd10tm_operation_code, c.icd9cm) AS procedure_code,
       coalesce(c.treatment IN ('y', 'Y'), false)::INT AS check_dent_treatment,
       'dental' AS source
FROM dtmain t
JOIN lookups c ON c.source_table = 'dttm' AND c.hospcode = t.hospcode AND c.code = t.tmcode
UNION ALL
SELECT o.hospcode, o.vn, o.begin_date_time::DATE, o.doctor,
       list_filter([c.icd9cm, o.icd9, c.icd10tm, a.icd10tm_operation_code], lambda x: x <> '')[1],
       0, 'eroper'
FROM doctor_operation o
LEFT JOIN lookups c
  ON c.source_table = 'er_oper_code' AND c.hospcode = o.hospcode AND c.er_oper_code = o.er_oper_code
LEFT JOIN lookups a
  ON a.source_table = 'er_oper_code_area' AND a.hospcode = o.hospcode
 AND a.er_oper_code_area_id = o.er_oper_code_area_id
