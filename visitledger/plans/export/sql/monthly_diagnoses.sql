-- uses: provider_matches
WITH matched AS (
  SELECT *, date_trunc('month', vstdate)::DATE AS month_start,
         regexp_full_match(diagtype, ' *[+]?0*1([.]0*)? *') AS principal
  FROM ovstdiag LEFT JOIN provider_matches USING (hospcode, doctor)
  WHERE vn IS NOT NULL AND vstdate IS NOT NULL
), entries AS (
  SELECT hospcode, vn, month_start, unnest([
      {'kind': 'codes', 'entry': icd10, 'place': diagtype},
      {'kind': 'doctors', 'entry': doctor, 'place': diagtype},
      {'kind': 'professions', 'entry': profession_label, 'place': diagtype},
      {'kind': 'providers', 'entry': provider_label, 'place': diagtype},
      {'kind': 'main codes', 'entry': if(principal, icd10, NULL), 'place': icd10},
      {'kind': 'main professions', 'entry': if(principal, profession_label, NULL), 'place': icd10},
      {'kind': 'main providers', 'entry': if(principal, provider_label, NULL), 'place': icd10}
    ], recursive := true)
  FROM matched
), firsts AS (
  SELECT * FROM entries
  QUALIFY 1 = row_number() OVER (
    PARTITION BY hospcode, vn, month_start, kind, entry ORDER BY place NULLS FIRST)
), texts AS (
  SELECT hospcode, vn, month_start, kind,
         string_agg(entry, ',' ORDER BY place NULLS FIRST, entry) AS joined
  FROM firsts GROUP BY ALL
), lists AS (
  SELECT hospcode, vn, month_start, map_from_entries(list((kind, joined))) AS by_kind
  FROM texts GROUP BY ALL
), counts AS (
  SELECT hospcode, vn, month_start, count(DISTINCT icd10) AS count_diag_use,
         (count(*) FILTER (principal) > 0)::INT AS check_has_pdx,
         (count(*) FILTER (is_physician AND regexp_matches(icd10, '^[Ee]1[0-4]')) > 0)::INT
           AS doctor_dm
  FROM matched GROUP BY ALL
)
SELECT hospcode, vn, month_start, count_diag_use,
       by_kind['codes'] AS list_diag_code,
       by_kind['main codes'] AS pdx,
       by_kind['main professions'] || '-' || by_kind['main providers'] AS list_diagnosis_provider,
       by_kind['doctors'] AS provider_id,
       by_kind['professions'] AS providertype,
       by_kind['providers'] AS provider_fname,
       check_has_pdx, doctor_dm
FROM counts JOIN lists USING (hospcode, vn, month_start)
