-- uses: citizen_ids
WITH seen AS (
  SELECT DISTINCT hospcode, hn, vstdate, citizen_id FROM ovst JOIN citizen_ids USING (hospcode, hn)
)
SELECT a.hospcode, a.hn, a.vstdate, count(DISTINCT b.hospcode) AS other_facilities,
       string_agg(DISTINCT b.hospcode, ',' ORDER BY b.hospcode) AS other_hospcodes
FROM seen a JOIN seen b USING (citizen_id, vstdate)
WHERE a.hospcode <> b.hospcode
GROUP BY ALL
