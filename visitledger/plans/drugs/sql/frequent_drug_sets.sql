-- uses: visit_drugs
WITH RECURSIVE everyone AS (
  SELECT count(DISTINCT (hospcode, vn)) AS n FROM visit_drugs
), held AS (
  SELECT DISTINCT hospcode, vn, []::VARCHAR[] AS names FROM visit_drugs
  UNION ALL
  SELECT hospcode, vn, list_append(held.names, drug_name) AS grown
  FROM held JOIN visit_drugs USING (hospcode, vn)
  WHERE drug_name > coalesce(held.names[-1], '')
  QUALIFY 500 * count(*) OVER (PARTITION BY grown) >= greatest(2500, (FROM everyone))
)
SELECT array_to_string(names, ' + ') AS drug_set, len(names)::INT AS set_size, count(*) AS visits,
       count(*) / (FROM everyone) AS support
FROM held
WHERE len(names) > 0
GROUP BY names
