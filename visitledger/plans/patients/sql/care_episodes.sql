-- uses: visit_prices
WITH visits AS (
  FROM ovst WHERE vn <> '' AND hn <> '' AND vstdate IS NOT NULL
  QUALIFY 1 = row_number() OVER (PARTITION BY hospcode, vn ORDER BY loaded_at DESC, vstdate, hn)
), marked AS (
  SELECT *, coalesce(vstdate - lag(vstdate) OVER (PARTITION BY hospcode, hn ORDER BY vstdate) > 14,
                     true) AS opens
  FROM visits LEFT JOIN visit_prices USING (hospcode, vn)
)
SELECT hospcode, hn, episode_no, min(vstdate) AS first_date, max(vstdate) AS last_date,
       count(*) AS visits, coalesce(sum(price), 0)::DECIMAL(28, 3) AS price
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY hospcode, hn ORDER BY vstdate))::INT
                  AS episode_no
      FROM marked)
GROUP BY ALL
