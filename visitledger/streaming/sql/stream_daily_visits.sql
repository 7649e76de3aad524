SELECT hospcode, vstdate, count(DISTINCT vn) AS visits, count(DISTINCT nullif(hn, '')) AS patients,
       max(loaded_at) AS last_loaded_at
FROM ovst
WHERE vn <> '' AND vstdate IS NOT NULL
GROUP BY ALL
