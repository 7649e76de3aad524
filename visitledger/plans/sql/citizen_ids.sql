-- The valid citizen IDs of each patient.
SELECT DISTINCT hospcode, patient_hn AS hn, translate(cid, '- ', '') AS citizen_id
FROM person
WHERE patient_hn <> '' AND regexp_full_match(citizen_id, '[0-9]{13}')
  AND citizen_id <> repeat('0', 13)
