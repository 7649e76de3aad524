-- uses: citizen_ids
WITH RECURSIVE reach(hospcode, hn, to_hospcode, to_hn) AS (
  SELECT hospcode, patient_hn, hospcode, patient_hn FROM person WHERE patient_hn <> ''
  UNION
  SELECT r.hospcode, r.hn, other.hospcode, other.hn
  FROM reach r
  JOIN citizen_ids own ON own.hospcode = r.to_hospcode AND own.hn = r.to_hn
  JOIN citizen_ids other USING (citizen_id)
)
SELECT r.hospcode, r.hn AS patient_hn, min(to_hospcode) AS master_hospcode,
       first(to_hn ORDER BY to_hospcode, to_hn) AS master_hn,
       count(DISTINCT (to_hospcode, to_hn)) AS n_records,
       count(DISTINCT to_hospcode) AS n_facilities, count(DISTINCT citizen_id) AS n_ids
FROM reach r LEFT JOIN citizen_ids i ON i.hospcode = r.to_hospcode AND i.hn = r.to_hn
GROUP BY ALL
