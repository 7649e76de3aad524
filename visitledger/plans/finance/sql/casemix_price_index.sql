-- uses: prices_by_diagnosis
SELECT hospcode, count(*) AS visits, sum(price)::DECIMAL(28, 3) AS observed,
       sum(peer_price) AS expected, if(expected > 0, observed / expected, NULL) AS price_index
FROM (SELECT *, (SELECT avg(o.price) FROM prices_by_diagnosis o
                 WHERE o.category = v.category AND o.hospcode <> v.hospcode) AS peer_price
      FROM prices_by_diagnosis v)
WHERE peer_price IS NOT NULL
GROUP BY hospcode
