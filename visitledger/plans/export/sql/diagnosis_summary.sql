-- uses: monthly_diagnoses
SELECT * EXCLUDE (month_start) FROM monthly_diagnoses WHERE month_start = DATE '2025-07-01'
