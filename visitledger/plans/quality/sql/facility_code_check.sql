SELECT hospcode,
       (SELECT count(*) FROM lookups c
        WHERE c.hospcode = f.hospcode AND source_table = 'opdconfig') AS config_rows,
       (SELECT if(count(*) = 1, min(c.hospitalcode), NULL) FROM lookups c
        WHERE c.hospcode = f.hospcode AND source_table = 'opdconfig') AS hospitalcode,
       (SELECT CASE WHEN count(*) > 1 THEN 'ambiguous' WHEN count(c.hospitalcode) = 0 THEN 'missing'
                    WHEN min(c.hospitalcode) <> f.hospcode THEN 'different' ELSE 'ok' END
        FROM lookups c WHERE c.hospcode = f.hospcode AND source_table = 'opdconfig') AS verdict,
       (SELECT count(DISTINCT vn) FROM ovst v WHERE v.hospcode = f.hospcode) AS visits
FROM (SELECT hospcode FROM ovst UNION SELECT hospcode FROM lookups) f
