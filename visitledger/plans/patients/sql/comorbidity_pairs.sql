-- uses: read_diagnoses
WITH held AS (
  SELECT *, count(*) OVER (PARTITION BY category) AS patients
  FROM (SELECT DISTINCT hospcode, hn, category FROM read_diagnoses
        WHERE hn <> '' AND category <> '')
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS both_patients,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT (hospcode, hn)) FROM held) / (a.patients * b.patients)
         AS lift
FROM held a JOIN held b USING (hospcode, hn)
WHERE a.category < b.category
GROUP BY a.category, b.category, a.patients, b.patients
HAVING count(*) >= 5
