WITH copies AS (
  SELECT hospcode, vn, icode, qty, sum_price, count(*) AS n FROM opitemrece GROUP BY ALL
)
SELECT c.hospcode, c.vn, c.icode, c.qty, c.sum_price, c.n AS n_copies,
       coalesce(r.n, 0) AS n_reversals,
       (c.sum_price * (n_copies - n_reversals - 1))::DECIMAL(28, 3) AS excess_amount
FROM copies c
LEFT JOIN copies r ON r.hospcode = c.hospcode AND r.vn = c.vn AND r.icode = c.icode
                  AND r.qty = -c.qty AND r.sum_price = -c.sum_price
WHERE c.vn <> '' AND c.icode <> '' AND c.qty > 0 AND c.sum_price > 0 AND n_copies - n_reversals >= 2
