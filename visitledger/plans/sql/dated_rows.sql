-- The five tables with a service date, stacked.
SELECT 'ovst' AS table_name, hospcode, vn, NULL AS doctor, vstdate AS day, loaded_at FROM ovst
UNION ALL SELECT 'ovstdiag', hospcode, vn, doctor, vstdate, loaded_at FROM ovstdiag
UNION ALL SELECT 'opitemrece', hospcode, vn, doctor, vstdate, loaded_at FROM opitemrece
UNION ALL SELECT 'dtmain', hospcode, vn, doctor, vstdate, loaded_at FROM dtmain
UNION ALL
SELECT 'doctor_operation', hospcode, vn, doctor, begin_date_time::DATE, loaded_at
FROM doctor_operation
