SELECT hospcode, icode, unitprice, count(*) AS n_lines,
       count(*) FILTER (gap > 0) AS over_lines, count(*) FILTER (gap < 0) AS under_lines,
       sum(greatest(gap, 0))::DECIMAL(28, 3) AS over_amount,
       sum(greatest(-gap, 0))::DECIMAL(28, 3) AS under_amount,
       count(*) FILTER (sum_price = 0) AS free_lines
FROM (
  SELECT *, sum_price - qty * unitprice AS gap
  FROM opitemrece
  JOIN (SELECT hospcode, icode, max(unitprice) AS unitprice FROM drugitems GROUP BY ALL)
    USING (hospcode, icode)
  WHERE qty > 0 AND gap IS NOT NULL)
GROUP BY ALL
HAVING bool_or(gap <> 0)
