-- uses: monthly_eligible_visits
SELECT hospcode, vn, month_start,
       lpad(person_id::VARCHAR, 9, '0') AS pid,
       CASE own_number WHEN secret THEN 'xxx' ELSE own_number END AS hn,
       'xxx' AS cid,
       pname AS patient_pname, sex,
       lpad(nationality, 3, '0') AS nation,
       lpad(citizenship, 3, '0') AS race,
       instype,
       concat_ws('|', scheme_name, CASE card WHEN secret THEN 'xxx' ELSE card END) AS insid,
       hospmain AS main, hospsub AS hsub,
       trim(regexp_replace(cc, '\r\n|\n|\r', ' ', 'g'), ' ')[:255] AS chiefcomp
FROM (
  SELECT *, trim(cid, ' ') AS secret, trim(hn, ' ') AS own_number,
         translate(pttypeno, '- ', '') AS card
  FROM monthly_eligible_visits)
