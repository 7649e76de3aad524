-- Per month and visit: the least of all combinations of its header rows.
SELECT v.hospcode, v.vn, date_trunc('month', v.vstdate)::DATE AS month_start,
       p.person_id, q.seq_id, v.hn, v.vstdate, v.pttype, v.pttypeno, v.hospmain, v.hospsub,
       p.cid, p.pname, p.sex, p.nationality, p.citizenship,
       scheme.name AS scheme_name, standard.pttype_std_code AS instype, s.cc
FROM ovst v
JOIN (SELECT DISTINCT * FROM ovst_seq) q ON q.hospcode = v.hospcode AND q.vn = v.vn
JOIN (SELECT DISTINCT * FROM opdscreen) s ON s.hospcode = v.hospcode AND s.vn = v.vn
JOIN person p ON p.hospcode = v.hospcode AND p.patient_hn = v.hn
SEMI JOIN patient r ON r.hospcode = v.hospcode AND r.hn = v.hn
LEFT JOIN lookups scheme
  ON scheme.source_table = 'pttype' AND scheme.hospcode = v.hospcode AND scheme.pttype = v.pttype
LEFT JOIN lookups standard
  ON standard.source_table = 'provis_instype' AND standard.hospcode = v.hospcode
 AND standard.code = scheme.nhso_code
WHERE v.vstdate IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY v.hospcode, v.vn, month_start
  ORDER BY p.person_id NULLS FIRST, q.seq_id NULLS FIRST, v.hn, v.vstdate, v.pttype NULLS FIRST,
           v.pttypeno NULLS FIRST, v.hospmain NULLS FIRST, v.hospsub NULLS FIRST,
           p.cid NULLS FIRST, p.pname NULLS FIRST, p.sex NULLS FIRST, p.nationality NULLS FIRST,
           p.citizenship NULLS FIRST, scheme_name NULLS FIRST, instype NULLS FIRST,
           s.cc NULLS FIRST)
