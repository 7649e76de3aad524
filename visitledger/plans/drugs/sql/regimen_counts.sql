-- The true counts that approx_common_regimens estimates.
-- uses: visit_drugs
SELECT regimen, count(*) AS visits
FROM (SELECT string_agg(drug_name, ' + ' ORDER BY drug_name) AS regimen
      FROM visit_drugs GROUP BY hospcode, vn)
GROUP BY ALL
