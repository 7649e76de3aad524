-- uses: lookup_keys
SELECT source_name, hospcode, key_value, count(*) AS n_rows, count(DISTINCT content) AS n_variants
FROM (
  SELECT source_table AS source_name, hospcode, key_value, to_json(t) AS content FROM lookup_keys t
  UNION ALL SELECT 'ovst', hospcode, vn, to_json(t) FROM (SELECT * EXCLUDE (loaded_at) FROM ovst) t
  UNION ALL SELECT 'ovst_seq', hospcode, vn, to_json(t) FROM ovst_seq t
  UNION ALL SELECT 'opdscreen', hospcode, vn, to_json(t) FROM opdscreen t
  UNION ALL SELECT 'patient', hospcode, hn, to_json(t) FROM patient t
  UNION ALL SELECT 'person', hospcode, patient_hn, to_json(t) FROM person t
  UNION ALL SELECT 'drugitems', hospcode, icode, to_json(t) FROM drugitems t)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
