-- uses: monthly_eligible_visits
SELECT * EXCLUDE (month_start) FROM monthly_eligible_visits WHERE month_start = DATE '2025-07-01'
