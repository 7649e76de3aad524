WITH counted AS (
  SELECT hospcode, vstdate AS service_date, count(DISTINCT vn) AS n
  FROM ovst WHERE vn <> '' AND vstdate IS NOT NULL GROUP BY ALL
), calendar AS (
  SELECT hospcode, unnest(generate_series(min(service_date),
                                          (SELECT max(service_date) FROM counted),
                                          INTERVAL 1 DAY))::DATE AS service_date
  FROM counted GROUP BY hospcode
)
SELECT hospcode, service_date, coalesce(n, 0) AS visits,
       avg(coalesce(n, 0)) OVER (so_far ROWS 6 PRECEDING) AS mean_7_days,
       (sum(coalesce(n, 0)) OVER (PARTITION BY hospcode, last_day(service_date)
                                  ORDER BY service_date))::BIGINT AS month_to_date,
       (service_date - max(service_date) FILTER (n > 0) OVER so_far)::INT AS silent_days
FROM calendar LEFT JOIN counted USING (hospcode, service_date)
WINDOW so_far AS (PARTITION BY hospcode ORDER BY service_date)
