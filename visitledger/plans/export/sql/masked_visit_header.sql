-- uses: monthly_masked_headers
SELECT * EXCLUDE (month_start) FROM monthly_masked_headers WHERE month_start = DATE '2025-07-01'
