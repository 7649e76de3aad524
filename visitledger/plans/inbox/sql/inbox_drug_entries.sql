-- Takes one entry at a time off the front of each list.
-- uses: newest_visits
WITH RECURSIVE rests(hospcode, vn, entry_no, pattern, rest) AS (
  SELECT hospcode, vn, 1,
         '(?s)^(.+?)\|qty=(-?\d{1,9})(?:\|sum_price=(-?\d{1,12}\.\d{3}))?'
           || if(length(list_drug_name) = 1024, ',', '(?:,|$)'),
         list_drug_name
  FROM newest_visits
  UNION ALL
  SELECT hospcode, vn, entry_no + 1, pattern, regexp_replace(rest, pattern, '')
  FROM rests WHERE regexp_matches(rest, pattern)
)
SELECT hospcode, vn, entry_no,
       if(regexp_matches(rest, pattern), regexp_extract(rest, pattern, 1), rest) AS drug_name,
       try_cast(regexp_extract(rest, pattern, 2) AS INT) AS qty,
       try_cast(regexp_extract(rest, pattern, 3) AS DECIMAL(15, 3)) AS sum_price,
       regexp_matches(rest, pattern) AS readable
FROM rests
WHERE rest <> ''
