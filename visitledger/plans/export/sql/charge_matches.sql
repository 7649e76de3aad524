-- Every dated charge line of a visit, once for each combination of lookup rows that it matches.
-- uses: provider_matches
SELECT l.*, date_trunc('month', l.vstdate)::DATE AS month_start,
       d.icode IS NOT NULL AS is_drug, d.name, d.unitcost, d.unitprice,
       u.doctorcode, p.provider_label, p.profession_label
FROM opitemrece l
LEFT JOIN drugitems d ON d.hospcode = l.hospcode AND d.icode = l.icode
LEFT JOIN lookups u
  ON u.source_table = 'opduser' AND u.hospcode = l.hospcode AND u.loginname = l.staff
LEFT JOIN provider_matches p ON p.hospcode = l.hospcode AND p.doctor = u.doctorcode
WHERE l.vn IS NOT NULL AND l.vstdate IS NOT NULL
