WITH entries AS (
  SELECT DISTINCT hospcode, vn, lower(name) AS name, qty, sum_price
  FROM opitemrece JOIN drugitems USING (hospcode, icode)
  WHERE vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
    AND vn IS NOT NULL AND qty IS NOT NULL AND sum_price IS NOT NULL AND name IS NOT NULL
)
SELECT hospcode, vn,
       to_json(list({'name': name, 'qty': qty, 'sum_price': sum_price::VARCHAR}
                    ORDER BY name, qty, sum_price))::VARCHAR AS drugs,
       count(*)::INT AS n_entries
FROM entries
GROUP BY ALL
