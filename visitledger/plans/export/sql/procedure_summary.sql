-- uses: monthly_procedures
SELECT * EXCLUDE (month_start) FROM monthly_procedures WHERE month_start = DATE '2025-07-01'
