-- uses: dated_rows
SELECT table_name, hospcode,
       CASE WHEN coalesce(row_key, '') = '' THEN 'no_key' WHEN undated THEN 'no_date'
         ELSE 'loaded' END AS outcome,
       count(*) AS n_rows
FROM (
  SELECT table_name, hospcode, vn AS row_key, day IS NULL AS undated FROM dated_rows
  UNION ALL SELECT 'ovst_seq', hospcode, vn, false FROM ovst_seq
  UNION ALL SELECT 'opdscreen', hospcode, vn, false FROM opdscreen
  UNION ALL SELECT 'patient', hospcode, hn, false FROM patient
  UNION ALL SELECT 'person', hospcode, patient_hn, false FROM person
  UNION ALL SELECT 'drugitems', hospcode, icode, false FROM drugitems
  UNION ALL SELECT 'lookups', hospcode, source_table, false FROM lookups)
GROUP BY ALL
