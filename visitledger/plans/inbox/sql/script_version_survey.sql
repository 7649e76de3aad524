-- uses: accepted_rows
WITH versions AS (
  SELECT hospcode, file_id, export_stamp,
         coalesce(nullif(nullif(trim(patient_fname, ' '), ''), 'xxx'), 'unknown') AS db_version,
         coalesce(nullif(nullif(trim(patient_lname, ' '), ''), 'xxx'), 'unknown') AS script_version,
         1 = row_number() OVER (PARTITION BY hospcode
                                ORDER BY export_stamp DESC, file_id DESC, row_no DESC) AS newest
  FROM accepted_rows
)
SELECT hospcode, db_version, script_version, count(DISTINCT file_id) AS n_files,
       min(export_stamp) AS first_stamp, max(export_stamp) AS last_stamp, bool_or(newest) AS in_use,
       script_version = 'unknown' OR script_version < (
         SELECT max(script_version) FROM versions WHERE script_version <> 'unknown') AS outdated
FROM versions
GROUP BY 1, 2, 3
