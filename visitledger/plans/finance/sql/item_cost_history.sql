WITH days AS (
  SELECT hospcode, icode, vstdate, cost
  FROM opitemrece
  WHERE icode <> '' AND vstdate IS NOT NULL AND cost IS NOT NULL
  GROUP BY hospcode, icode, vstdate, cost
  QUALIFY 1 = row_number() OVER (PARTITION BY hospcode, icode, vstdate ORDER BY count(*) DESC, cost)
), spells AS (
  SELECT hospcode, icode, cost, min(vstdate) AS valid_from, count(*) AS n_days
  FROM (SELECT *, row_number() OVER (PARTITION BY hospcode, icode ORDER BY vstdate)
                - row_number() OVER (PARTITION BY hospcode, icode, cost ORDER BY vstdate) AS island
        FROM days)
  GROUP BY hospcode, icode, cost, island
)
SELECT hospcode, icode, valid_from, lead(valid_from) OVER item AS valid_to, cost AS unit_cost,
       lag(cost) OVER item AS previous_cost, n_days
FROM spells
WINDOW item AS (PARTITION BY hospcode, icode ORDER BY valid_from)
