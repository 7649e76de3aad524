-- uses: dated_rows
SELECT table_name, hospcode, count(*) AS n_rows,
       min(delay) FILTER (100 * place >= 50 * n) AS p50_days,
       min(delay) FILTER (100 * place >= 95 * n) AS p95_days,
       min(delay) FILTER (100 * place >= 99 * n) AS p99_days,
       max(delay) AS max_days,
       count(*) FILTER (loaded_at::DATE > last_day(day) + 4) AS missed_rows
FROM (
  SELECT *, (loaded_at::DATE - day)::INT AS delay, count(*) OVER origin AS n,
         row_number() OVER (origin ORDER BY loaded_at::DATE - day) AS place
  FROM dated_rows WHERE day IS NOT NULL
  WINDOW origin AS (PARTITION BY table_name, hospcode))
GROUP BY ALL
