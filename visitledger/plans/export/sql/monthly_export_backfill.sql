-- uses: monthly_exports
SELECT hospcode, start_date, hdc_date, stop_date, date_serv, pid, hn, insid, cost, price,
       count_diag_use, list_diag_code, pdx, list_procedure_code, list_drug_name, doctor_dm
FROM monthly_exports
