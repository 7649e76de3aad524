-- uses: read_diagnoses, visit_drugs
WITH met AS (
  SELECT *, count(DISTINCT visit) OVER (PARTITION BY category) AS category_visits,
         count(DISTINCT visit) OVER (PARTITION BY drug_name) AS drug_visits,
         count(DISTINCT visit) OVER () AS all_visits
  FROM (SELECT DISTINCT (hospcode, vn) AS visit, category, drug_name
        FROM read_diagnoses JOIN visit_drugs USING (hospcode, vn) WHERE category <> '')
)
SELECT category, drug_name, count(*) AS both_visits, category_visits, drug_visits,
       both_visits * all_visits / (category_visits * drug_visits) AS lift
FROM met
GROUP BY category, drug_name, category_visits, drug_visits, all_visits
HAVING both_visits >= 5
