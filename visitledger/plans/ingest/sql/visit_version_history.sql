WITH loads AS (
  SELECT *, (hn, vstdate, pttype, hospmain, hospsub) AS content
  FROM ovst
  WHERE vn <> ''
  QUALIFY 1 = row_number() OVER (
    PARTITION BY hospcode, vn, loaded_at
    ORDER BY hn NULLS FIRST, vstdate NULLS FIRST, pttype NULLS FIRST, hospmain NULLS FIRST,
             hospsub NULLS FIRST)
), changes AS (
  SELECT * FROM loads
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY hospcode, vn ORDER BY loaded_at)
)
SELECT hospcode, vn, (row_number() OVER visit)::INT AS version_no, hn, vstdate, pttype, hospmain,
       hospsub, loaded_at AS valid_from, lead(loaded_at) OVER visit AS valid_to
FROM changes
WINDOW visit AS (PARTITION BY hospcode, vn ORDER BY loaded_at)
