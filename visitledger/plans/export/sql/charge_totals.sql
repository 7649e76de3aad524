-- uses: monthly_charge_totals
SELECT * EXCLUDE (month_start) FROM monthly_charge_totals WHERE month_start = DATE '2025-07-01'
