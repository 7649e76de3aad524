-- uses: drug_lines
WITH logins AS (FROM lookups WHERE source_table = 'opduser' AND doctorcode <> '')
SELECT hospcode, staff, count(*) FILTER (NOT mapped) AS unmapped_lines,
       count(*) FILTER (mapped AND coalesce(doctor, '') = '') AS no_prescriber_lines,
       count(*) FILTER (same) AS same_lines,
       count(*) FILTER (mapped AND doctor <> '' AND NOT same) AS other_lines,
       other_lines / nullif(same_lines + other_lines, 0) AS mismatch_share
FROM (
  SELECT *, EXISTS (FROM logins u WHERE u.hospcode = l.hospcode AND loginname = staff) AS mapped,
         EXISTS (FROM logins u WHERE u.hospcode = l.hospcode AND loginname = staff
                 AND doctorcode = doctor) AS same
  FROM drug_lines l)
GROUP BY hospcode, staff
