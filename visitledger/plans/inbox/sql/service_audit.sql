-- uses: newest_visits
WITH served AS (
  SELECT hospcode, vn, 'diagnosis' AS service, provider_fname AS provider
  FROM newest_visits WHERE count_diag_use > 0
  UNION ALL
  SELECT hospcode, vn, 'procedure', list_procedure_provider
  FROM newest_visits WHERE count_procedure_use > 0
  UNION ALL
  SELECT hospcode, vn, 'drug', list_drug_provider FROM newest_visits WHERE count_drug_use > 0
  UNION ALL
  SELECT hospcode, vn, 'diabetes', list_diagnosis_provider FROM newest_visits WHERE doctor_dm = 1
), marked AS (
  SELECT hospcode, strftime(date_serv, '%Y-%m') AS service_month, pid, price,
         served.service IS NOT NULL AND coalesce(trim(provider, ' '), '') = '' AS lacks_provider,
         coalesce(served.service, 'none') AS service, len(pdx_codes) = 0 AS lacks_pdx
  FROM newest_visits LEFT JOIN served USING (hospcode, vn)
)
SELECT hospcode, service_month, service, count(*) AS visits, count(DISTINCT pid) AS patients,
       count(*) FILTER (lacks_pdx) AS no_pdx, count(*) FILTER (lacks_provider) AS no_provider,
       count(*) FILTER (NOT lacks_pdx AND NOT lacks_provider) AS complete_visits,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_price
FROM marked
GROUP BY ALL
