-- uses: monthly_drug_lists
SELECT * EXCLUDE (month_start) FROM monthly_drug_lists WHERE month_start = DATE '2025-07-01'
