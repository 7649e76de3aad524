-- uses: read_diagnoses
WITH taken AS (
  SELECT hospcode, strftime(vstdate, '%Y-%m') AS service_month, category, vn,
         count(DISTINCT vn) OVER (PARTITION BY hospcode, service_month) AS all_visits
  FROM read_diagnoses
  WHERE principal AND vstdate IS NOT NULL AND vn <> '' AND category <> ''
)
SELECT hospcode, service_month,
       (row_number() OVER (PARTITION BY hospcode, service_month
                           ORDER BY count(DISTINCT vn) DESC, category))::INT AS rank_no,
       category, count(DISTINCT vn) AS visits, visits / all_visits AS visit_share
FROM taken
GROUP BY hospcode, service_month, category, all_visits
QUALIFY rank_no <= 10
