SELECT hospcode, icode, date_trunc('week', vstdate)::DATE AS week_start, count(*) AS n_lines,
       coalesce(sum(qty), 0)::BIGINT AS net_qty,
       coalesce(sum(sum_price), 0)::DECIMAL(28, 3) AS billed,
       (net_qty * max(unitcost))::DECIMAL(28, 3) AS catalogue_cost
FROM opitemrece
JOIN (SELECT hospcode, icode, max(unitcost) AS unitcost FROM drugitems GROUP BY ALL)
  USING (hospcode, icode)
WHERE vstdate IS NOT NULL
GROUP BY 1, 2, 3
