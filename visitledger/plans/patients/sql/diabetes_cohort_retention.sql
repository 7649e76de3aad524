-- uses: read_diagnoses
WITH members AS (
  SELECT hospcode, hn, min(vstdate) AS joined FROM read_diagnoses
  WHERE diabetes AND hn <> '' GROUP BY ALL
), chances AS (
  SELECT *, unnest(generate_series(
              1, date_diff('month', joined, (SELECT max(vstdate) FROM ovst))))::INT AS months_after
  FROM members
)
SELECT strftime(joined, '%Y-%m') AS cohort_month, months_after, count(*) AS cohort_size,
       count(*) FILTER (came_back) AS returned, returned / cohort_size AS retention
FROM (SELECT *, EXISTS (FROM ovst v WHERE v.hospcode = c.hospcode AND v.hn = c.hn
                        AND date_diff('month', joined, v.vstdate) = months_after) AS came_back
      FROM chances c)
GROUP BY 1, 2
