-- uses: read_diagnoses
WITH weeks AS (
  SELECT hospcode, category, date_trunc('week', vstdate)::DATE AS week_start,
         count(DISTINCT vn) AS cases
  FROM read_diagnoses WHERE vstdate IS NOT NULL AND vn <> '' AND category <> '' GROUP BY ALL
), baselines AS (
  SELECT w.hospcode, w.category, w.week_start, w.cases, coalesce(earlier.cases, 0) AS past
  FROM (SELECT *, unnest(range(1, 9))::INT AS back FROM weeks) w
  LEFT JOIN weeks earlier ON earlier.hospcode = w.hospcode AND earlier.category = w.category
                         AND earlier.week_start = w.week_start - 7 * back
  WHERE w.week_start >= (SELECT min(week_start) + 56 FROM weeks)
)
SELECT hospcode, category, week_start, cases, avg(past) AS baseline_mean,
       stddev_pop(past) AS baseline_sd,
       cases >= 3 AND cases > avg(past)
         AND (cases - avg(past)) ** 2 > 9 * (avg(past * past) - avg(past) ** 2) AS is_signal
FROM baselines
GROUP BY 1, 2, 3, 4
