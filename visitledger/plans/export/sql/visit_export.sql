-- uses: monthly_exports
SELECT * FROM monthly_exports WHERE start_date = '2025-07-01'
