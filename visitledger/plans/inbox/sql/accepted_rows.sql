-- uses: inbox_conform
SELECT c.*, received_at, patient_fname, patient_lname, provider_fname, list_diagnosis_provider,
       list_procedure_provider, list_drug_provider, list_drug_name
FROM inbox_conform c JOIN export_inbox USING (file_id, row_no)
WHERE accepted
