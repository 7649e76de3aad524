-- uses: drug_lines
SELECT *, (row_number() OVER ranking)::INT AS spend_rank,
       sum(spend) OVER ranking / sum(spend) OVER facility AS cumulative_share,
       CASE WHEN 100 * (sum(spend) OVER ranking - spend) < 80 * sum(spend) OVER facility THEN 'A'
            WHEN 100 * (sum(spend) OVER ranking - spend) < 95 * sum(spend) OVER facility THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT hospcode, icode, coalesce(sum(qty), 0)::BIGINT AS net_qty,
             sum(qty * cost)::DECIMAL(28, 3) AS spend
      FROM drug_lines GROUP BY ALL HAVING spend > 0)
WINDOW facility AS (PARTITION BY hospcode),
       ranking AS (PARTITION BY hospcode ORDER BY spend DESC, icode)
