-- uses: accepted_rows
SELECT *, count(*) OVER visit AS n_rows, count(DISTINCT export_stamp) OVER visit AS n_versions
FROM accepted_rows
WINDOW visit AS (PARTITION BY hospcode, vn)
QUALIFY 1 = row_number() OVER (visit ORDER BY export_stamp DESC, file_id DESC, row_no DESC)
