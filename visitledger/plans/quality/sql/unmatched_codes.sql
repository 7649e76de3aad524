-- uses: lookup_keys
WITH used(link, list_name, hospcode, code_value) AS (
  SELECT 'ovst.pttype', 'pttype', hospcode, pttype FROM ovst
  UNION ALL SELECT 'ovstdiag.doctor', 'doctor', hospcode, doctor FROM ovstdiag
  UNION ALL SELECT 'opitemrece.staff', 'opduser', hospcode, staff FROM opitemrece
  UNION ALL SELECT 'dtmain.doctor', 'doctor', hospcode, doctor FROM dtmain
  UNION ALL SELECT 'dtmain.tmcode', 'dttm', hospcode, tmcode FROM dtmain
  UNION ALL SELECT 'doctor_operation.doctor', 'doctor', hospcode, doctor FROM doctor_operation
  UNION ALL
  SELECT 'doctor_operation.er_oper_code', 'er_oper_code', hospcode, er_oper_code::VARCHAR
  FROM doctor_operation
  UNION ALL
  SELECT 'doctor_operation.er_oper_code_area_id', 'er_oper_code_area', hospcode,
         er_oper_code_area_id::VARCHAR
  FROM doctor_operation
)
SELECT link, hospcode, code_value, n_rows,
       EXISTS (FROM lookup_keys k WHERE k.hospcode = u.hospcode AND source_table = list_name
               AND upper(trim(key_value, ' ')) = upper(trim(code_value, ' '))) AS fixable
FROM (SELECT *, count(*) AS n_rows FROM used WHERE code_value IS NOT NULL GROUP BY ALL) u
WHERE NOT EXISTS (FROM lookup_keys k WHERE k.hospcode = u.hospcode AND source_table = list_name
                  AND key_value = code_value)
