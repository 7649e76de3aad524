-- The 44 export columns, with every calendar month as its own period.
-- uses: monthly_eligible_visits, monthly_masked_headers, monthly_diagnoses
-- uses: monthly_charge_totals, monthly_drug_lists, monthly_procedures
SELECT vn AS hdc_date, '2025-08-04 12:00:00' AS export_stamp,
       month_start::VARCHAR AS start_date, last_day(month_start)::VARCHAR AS stop_date,
       hospcode, seq_id::VARCHAR AS seq, vstdate::VARCHAR AS date_serv,
       pid, h.hn, h.cid, patient_pname, 'db' AS patient_fname, 'v1' AS patient_lname,
       h.sex, nation, race, h.instype, insid, main, hsub, chiefcomp,
       cost::VARCHAR AS cost, price::VARCHAR AS price,
       pay_price::VARCHAR AS pay_price, actualpay::VARCHAR AS actualpay,
       count_diag_use::VARCHAR AS count_diag_use, list_diag_code, pdx, list_diagnosis_provider,
       provider_id, providertype, provider_fname, 'xxx' AS provider_lname,
       count_procedure_use::VARCHAR AS count_procedure_use, list_procedure_code,
       list_procedure_provider,
       count_drug_use::VARCHAR AS count_drug_use, list_drug_name, list_drug_provider,
       '0' AS has_dent, '0' AS list_dent_code, '0' AS list_dent_name,
       doctor_dm::VARCHAR AS doctor_dm, '2025-08-04 12:00:00' AS import_datetimestamp
FROM monthly_eligible_visits
JOIN monthly_masked_headers h USING (hospcode, vn, month_start)
LEFT JOIN monthly_diagnoses USING (hospcode, vn, month_start)
LEFT JOIN monthly_charge_totals USING (hospcode, vn, month_start)
LEFT JOIN monthly_drug_lists USING (hospcode, vn, month_start)
LEFT JOIN monthly_procedures USING (hospcode, vn, month_start)
