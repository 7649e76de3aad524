-- Diagnosis rows, with what their hand-keyed code and type mean.
SELECT *, upper(trim(icd10, ' '))[:3] AS category,
       coalesce(regexp_full_match(diagtype, ' *[+]?0*1([.]0*)? *'), false) AS principal,
       coalesce(regexp_matches(icd10, '^[Ee]1[0-4]'), false) AS diabetes
FROM ovstdiag
