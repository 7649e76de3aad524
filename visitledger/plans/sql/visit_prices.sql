SELECT hospcode, vn, sum(sum_price) AS price, sum(qty * cost) AS cost
FROM opitemrece
WHERE vn <> ''
GROUP BY ALL
