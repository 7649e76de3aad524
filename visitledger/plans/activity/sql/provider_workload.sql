-- uses: dated_rows
WITH work AS (
  SELECT *, strftime(day, '%Y-%m') AS service_month,
         count(DISTINCT vn) OVER (PARTITION BY hospcode, doctor, day) AS that_day
  FROM dated_rows WHERE day IS NOT NULL AND vn <> '' AND doctor <> ''
)
SELECT hospcode, doctor, service_month,
       (SELECT min(provider_type_code) FROM lookups d
        WHERE source_table = 'doctor' AND d.hospcode = work.hospcode AND d.code = work.doctor)
         AS provider_type_code,
       count(DISTINCT vn) FILTER (table_name = 'ovstdiag') AS diagnosis_visits,
       count(DISTINCT vn) FILTER (table_name = 'opitemrece') AS charge_visits,
       count(DISTINCT vn) FILTER (table_name = 'dtmain') AS dental_visits,
       count(DISTINCT vn) FILTER (table_name = 'doctor_operation') AS operation_visits,
       count(DISTINCT vn) AS visits, count(DISTINCT day) AS active_days,
       first(day ORDER BY that_day DESC, day) AS peak_day, max(that_day) AS peak_visits
FROM work
GROUP BY 1, 2, 3
