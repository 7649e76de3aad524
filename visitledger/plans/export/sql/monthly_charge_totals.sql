-- uses: charge_matches
SELECT hospcode, vn, month_start,
       trunc(sum(qty * cost), 2)::DECIMAL(18, 2) AS cost,
       trunc(sum(sum_price), 2)::DECIMAL(18, 2) AS price,
       trunc(sum(if(is_drug, qty * unitprice, 0)), 2)::DECIMAL(18, 2) AS pay_price,
       trunc(sum(if(is_drug, qty * unitcost, 0)), 2)::DECIMAL(18, 2) AS actualpay,
       count(DISTINCT icode) AS count_all,
       count(DISTINCT icode) FILTER (is_drug) AS count_drug_use,
       min(hn) AS line_hn, min(vstdate) AS line_date
FROM charge_matches
GROUP BY ALL
