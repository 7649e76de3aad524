-- uses: visit_prices
WITH visits AS (
  SELECT hospcode, vn, strftime(vstdate, '%Y-%m') AS service_month,
         coalesce((SELECT min(c.pttype_std_code)
                   FROM lookups s JOIN lookups c ON c.hospcode = s.hospcode AND c.code = s.nhso_code
                   WHERE s.source_table = 'pttype' AND c.source_table = 'provis_instype'
                     AND s.hospcode = v.hospcode AND s.pttype = v.pttype), 'unknown') AS instype
  FROM ovst v
  WHERE vn <> '' AND vstdate IS NOT NULL
  QUALIFY 1 = row_number() OVER (PARTITION BY hospcode, vn
                                 ORDER BY loaded_at DESC, vstdate, pttype NULLS LAST)
)
SELECT hospcode, instype, service_month, count(*) AS visits,
       coalesce(sum(price), 0)::DECIMAL(28, 3) AS price,
       coalesce(sum(cost), 0)::DECIMAL(28, 3) AS cost
FROM visits LEFT JOIN visit_prices USING (hospcode, vn)
GROUP BY CUBE (hospcode, instype, service_month)
HAVING count(*) > 0
