-- Charge lines of catalogued drugs, with the name that compares across facilities.
SELECT *
FROM opitemrece
JOIN (SELECT hospcode, icode, min(nullif(trim(lower(name), ' '), '')) AS drug_name
      FROM drugitems GROUP BY ALL) USING (hospcode, icode)
