-- uses: monthly_exports
WITH months AS (
  SELECT hospcode, start_date::DATE AS month_start, start_date[:7] AS service_month,
         count(*) AS visits, count(DISTINCT pid) AS patients, count(pdx) AS with_pdx,
         count(*) FILTER (count_drug_use::INT > 0) AS with_drug,
         count(*) FILTER (count_procedure_use::INT > 0) AS with_procedure,
         count(*) FILTER (doctor_dm = '1') AS with_diabetes,
         coalesce(sum(price::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS total_price
  FROM monthly_exports GROUP BY ALL
)
SELECT m.* EXCLUDE (month_start), m.visits - earlier.visits AS visit_change,
       (rank() OVER (PARTITION BY m.month_start ORDER BY m.visits DESC))::INT AS volume_rank
FROM months m
LEFT JOIN months earlier
  ON earlier.hospcode = m.hospcode AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
