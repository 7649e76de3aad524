-- uses: dated_rows
SELECT table_name, hospcode,
       CASE WHEN coalesce(vn, '') = '' THEN 'no_vn'
            WHEN visit_rows IS NULL THEN 'no_visit'
            WHEN day IS NULL OR visit_day IS NULL THEN 'no_date'
            WHEN last_day(day) <> last_day(visit_day) THEN 'other_month'
            WHEN day <> visit_day THEN 'other_day' ELSE 'same_day' END AS link_state,
       count(*) AS n_rows, max(abs(day - visit_day))::INT AS max_days_apart
FROM dated_rows
LEFT JOIN (SELECT hospcode, vn, min(vstdate) AS visit_day, count(*) AS visit_rows
           FROM ovst WHERE vn <> '' GROUP BY ALL) USING (hospcode, vn)
WHERE table_name <> 'ovst'
GROUP BY ALL
