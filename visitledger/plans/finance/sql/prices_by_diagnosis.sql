-- uses: visit_prices, read_diagnoses
SELECT hospcode, vn, min(category) AS category, price::DECIMAL(28, 3) AS price
FROM visit_prices JOIN read_diagnoses USING (hospcode, vn)
WHERE principal AND category <> '' AND price IS NOT NULL
GROUP BY ALL
