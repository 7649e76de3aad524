-- uses: charge_matches
SELECT hospcode, vn, month_start,
       string_agg(DISTINCT entry, ',' ORDER BY entry) AS list_drug_name,
       string_agg(DISTINCT prescriber, ',' ORDER BY prescriber) FILTER (name IS NOT NULL)
         AS list_drug_doctor_code,
       string_agg(DISTINCT provider_label, ',' ORDER BY provider_label) FILTER (name IS NOT NULL)
         AS list_drug_provider,
       string_agg(DISTINCT profession_label, ',' ORDER BY profession_label)
         FILTER (name IS NOT NULL) AS list_drug_provider_code_name
FROM (
  SELECT *, coalesce(doctor, doctorcode) AS prescriber,
         lower(name) || '|qty=' || qty || '|sum_price=' || sum_price AS entry
  FROM charge_matches)
GROUP BY ALL
