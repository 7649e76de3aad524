-- uses: read_diagnoses, physicians
SELECT d.hospcode, vn, condition_name, min(upper(icd10)) AS first_code,
       bool_or(principal) AS is_principal, bool_or(p.doctor IS NOT NULL) AS by_physician
FROM read_diagnoses d
JOIN (VALUES ('diabetes', 'E10', 'E14'), ('metabolic', 'E00', 'E90'),
             ('hypertension', 'I10', 'I15'), ('respiratory', 'J00', 'J99'))
     ranges(condition_name, low, high) ON upper(icd10[:3]) BETWEEN low AND high
LEFT JOIN physicians p ON p.hospcode = d.hospcode AND p.doctor = d.doctor
WHERE vn <> ''
GROUP BY ALL
