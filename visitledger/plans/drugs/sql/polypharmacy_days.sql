-- uses: drug_lines
WITH given AS (
  SELECT DISTINCT hospcode, hn, vstdate, icode FROM drug_lines WHERE hn <> '' AND qty > 0
)
SELECT d.hospcode, d.hn, d.vstdate,
       count(*) FILTER (g.vstdate = d.vstdate) AS drugs_today,
       count(DISTINCT icode) AS drugs_30_days,
       drugs_30_days - count(DISTINCT icode) FILTER (g.vstdate < d.vstdate) AS new_drugs
FROM (SELECT DISTINCT hospcode, hn, vstdate FROM given) d
JOIN given g
  ON g.hospcode = d.hospcode AND g.hn = d.hn AND g.vstdate BETWEEN d.vstdate - 29 AND d.vstdate
GROUP BY 1, 2, 3
HAVING drugs_30_days >= 5
