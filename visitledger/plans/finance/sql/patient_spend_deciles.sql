WITH patients AS (
  SELECT sum(sum_price)::DECIMAL(28, 3) AS spend
  FROM opitemrece WHERE hn <> '' GROUP BY hospcode, hn HAVING spend > 0
)
SELECT decile::INT AS decile, count(*) AS patients, min(spend) AS min_spend,
       max(spend) AS max_spend, sum(spend)::DECIMAL(28, 3) AS total_spend,
       sum(sum(spend)) OVER (ORDER BY decile) / sum(sum(spend)) OVER () AS cumulative_share
FROM (SELECT spend, 1 + 10 * (row_number() OVER (ORDER BY spend DESC) - 1) // count(*) OVER ()
                      AS decile
      FROM patients)
GROUP BY decile
