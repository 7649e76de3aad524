-- uses: dated_procedures
WITH crosswalk AS (
    SELECT if(source_table = 'dttm', icd10tm_operation_code, icd10tm) AS procedure_code, icd9cm
    FROM lookups
    WHERE source_table IN ('dttm', 'er_oper_code') AND procedure_code <> '' AND icd9cm <> ''
    GROUP BY procedure_code, icd9cm
    QUALIFY row_number() OVER (
        PARTITION BY procedure_code ORDER BY count(DISTINCT hospcode) DESC, icd9cm) = 1)
SELECT strftime(vstdate, '%Y-%m') AS service_month, coalesce(icd9cm, procedure_code) AS standard_code,
       count(*) AS procedures, count(*) FILTER (icd9cm <> procedure_code) AS recoded,
       count(DISTINCT hospcode) AS facilities,
       count(DISTINCT (hospcode, vn)) FILTER (vn <> '') AS visits
FROM dated_procedures LEFT JOIN crosswalk USING (procedure_code)
WHERE vstdate IS NOT NULL AND procedure_code <> ''
GROUP BY ALL
