-- uses: eligible_visits, charge_matches, charge_totals
WITH july AS (
  FROM opitemrece WHERE vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
), sums AS (
  SELECT hospcode, coalesce(sum(COLUMNS(* EXCLUDE hospcode)), 0)
  FROM (
    SELECT hospcode, sum_price AS ledger FROM july
    UNION ALL BY NAME
    SELECT hospcode, sum_price AS lost FROM july ANTI JOIN eligible_visits USING (hospcode, vn)
    UNION ALL BY NAME
    SELECT hospcode, sum_price AS multiplied
    FROM charge_matches SEMI JOIN eligible_visits USING (hospcode, vn)
    WHERE month_start = DATE '2025-07-01'
    UNION ALL BY NAME
    SELECT hospcode, price AS shown
    FROM charge_totals SEMI JOIN eligible_visits USING (hospcode, vn))
  GROUP BY hospcode
)
SELECT hospcode, ledger::DECIMAL(28, 3) AS ledger_total, lost::DECIMAL(28, 3) AS unexported_total,
       (multiplied - ledger + lost)::DECIMAL(28, 3) AS inflation,
       (multiplied - shown)::DECIMAL(28, 3) AS cut_off, shown::DECIMAL(28, 3) AS exported_total
FROM sums
