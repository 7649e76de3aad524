-- uses: eligible_visits, masked_visit_header
SELECT hospcode, vn, field_name,
       CASE WHEN regexp_full_match(own, '\d{13}') AND own <> repeat('0', 13)
                 AND contains(translate(shown, '- ', ''), own) THEN 'own_id'
            WHEN regexp_matches(translate(shown, '- ', ''), '(^|\D)\d{13}($|\D)') THEN 'id_like'
       END AS finding
FROM (
  SELECT hospcode, vn, translate(v.cid, '- ', '') AS own,
         unnest(['hn', 'insid', 'chiefcomp']) AS field_name,
         unnest([h.hn, h.insid, h.chiefcomp]) AS shown
  FROM eligible_visits v JOIN masked_visit_header h USING (hospcode, vn))
WHERE finding IS NOT NULL
