-- uses: accepted_rows
WITH due AS (
  SELECT hospcode, unnest(range(DATE '2025-03-01', DATE '2025-09-01', INTERVAL 1 DAY)) AS day
  FROM (SELECT DISTINCT hospcode FROM accepted_rows)
)
SELECT due.hospcode, strftime(day, '%Y-%m') AS service_month,
       (count(DISTINCT day) FILTER (file_id IS NOT NULL))::INT AS days_covered,
       count(DISTINCT file_id) AS n_files, min(received_at) AS first_received,
       CASE days_covered WHEN 0 THEN 'missing' WHEN count(DISTINCT day) THEN 'complete'
         ELSE 'partial' END AS coverage
FROM due
LEFT JOIN accepted_rows r ON r.hospcode = due.hospcode AND day BETWEEN start_date AND stop_date
GROUP BY 1, 2
