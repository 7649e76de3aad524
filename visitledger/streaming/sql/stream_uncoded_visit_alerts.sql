-- uses: read_diagnoses
SELECT *
FROM (SELECT hospcode, vn, min(loaded_at) AS arrived_at, arrived_at + INTERVAL 168 HOURS AS due_at
      FROM ovst WHERE vn <> '' GROUP BY hospcode, vn) v
WHERE due_at < (SELECT max(loaded_at) FROM ovst) AND due_at < (SELECT max(loaded_at) FROM ovstdiag)
  AND NOT EXISTS (FROM read_diagnoses d WHERE d.hospcode = v.hospcode AND d.vn = v.vn
                  AND principal AND icd10 <> '' AND d.loaded_at <= due_at)
