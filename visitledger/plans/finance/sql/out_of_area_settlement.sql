-- uses: visit_prices
WITH visits AS (
  FROM ovst WHERE vn <> '' AND vstdate IS NOT NULL
  QUALIFY 1 = row_number() OVER (PARTITION BY hospcode, vn
                                 ORDER BY loaded_at DESC, vstdate, hospsub NULLS LAST)
)
SELECT strftime(vstdate, '%Y-%m') AS service_month,
       least(hospcode, hospsub) AS facility_a, greatest(hospcode, hospsub) AS facility_b,
       count(*) FILTER (hospcode < hospsub) AS visits_at_a,
       coalesce(sum(price) FILTER (hospcode < hospsub), 0)::DECIMAL(28, 3) AS price_at_a,
       count(*) FILTER (hospcode > hospsub) AS visits_at_b,
       coalesce(sum(price) FILTER (hospcode > hospsub), 0)::DECIMAL(28, 3) AS price_at_b,
       (price_at_a - price_at_b)::DECIMAL(28, 3) AS net_due_to_a
FROM visits LEFT JOIN visit_prices USING (hospcode, vn)
WHERE hospsub NOT IN ('', hospcode)
GROUP BY 1, 2, 3
