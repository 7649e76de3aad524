-- uses: dated_procedures, provider_matches
SELECT hospcode, vn, date_trunc('month', vstdate)::DATE AS month_start,
       count(DISTINCT procedure_code) AS count_procedure_use,
       string_agg(DISTINCT procedure_code, ',' ORDER BY procedure_code) AS list_procedure_code,
       string_agg(DISTINCT provider_label, ',' ORDER BY provider_label) AS list_procedure_provider,
       string_agg(DISTINCT profession_label, ',' ORDER BY profession_label)
         AS list_procedure_provider_code_name,
       bool_or(source = 'dental')::INT AS check_procedure_dental,
       max(check_dent_treatment) AS check_dent_treatment
FROM dated_procedures LEFT JOIN provider_matches USING (hospcode, doctor)
WHERE vn IS NOT NULL AND procedure_code IS NOT NULL
GROUP BY ALL
