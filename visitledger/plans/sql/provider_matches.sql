-- Every provider row with every profession row that it matches.
SELECT d.hospcode, d.code AS doctor,
       '[' || d.code || ']' || d.fname AS provider_label,
       '[' || t.provider_type_code || ']' || t.provider_type_name AS profession_label,
       coalesce(starts_with(t.provider_type_code, '01'), false) AS is_physician
FROM lookups d
LEFT JOIN lookups t
  ON t.source_table = 'provider_type' AND t.hospcode = d.hospcode
 AND t.provider_type_code = d.provider_type_code
WHERE d.source_table = 'doctor'
