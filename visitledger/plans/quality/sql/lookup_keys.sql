-- The rows of the lookup lists, each with its list's key as text.
SELECT *, CASE source_table
    WHEN 'pttype' THEN pttype
    WHEN 'provis_instype' THEN code
    WHEN 'doctor' THEN code
    WHEN 'dttm' THEN code
    WHEN 'provider_type' THEN provider_type_code
    WHEN 'opduser' THEN loginname
    WHEN 'er_oper_code' THEN er_oper_code::VARCHAR
    WHEN 'er_oper_code_area' THEN er_oper_code_area_id::VARCHAR
  END AS key_value
FROM lookups
