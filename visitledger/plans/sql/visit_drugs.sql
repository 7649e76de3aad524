-- uses: drug_lines
SELECT DISTINCT hospcode, vn, drug_name
FROM drug_lines
WHERE vn <> '' AND qty > 0 AND drug_name IS NOT NULL
