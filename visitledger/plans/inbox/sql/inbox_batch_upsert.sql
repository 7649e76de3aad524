-- uses: accepted_rows
WITH candidates AS (
  SELECT strftime(received_at, '%Y-%m') AS batch_month, hospcode, vn,
         max({'stamp': export_stamp, 'file': file_id, 'line': row_no, 'price': price}) AS best
  FROM accepted_rows GROUP BY ALL
), actions AS (
  SELECT batch_month, hospcode, count(*) FILTER (rival IS NULL) AS inserted,
         count(*) FILTER (best > rival) AS updated, count(*) FILTER (best < rival) AS stale
  FROM (SELECT *, max(best) OVER (PARTITION BY hospcode, vn ORDER BY batch_month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rival
        FROM candidates)
  GROUP BY ALL
), afterwards AS (
  SELECT a.*, c.vn, max(c.best).price AS price
  FROM actions a JOIN candidates c ON c.hospcode = a.hospcode AND c.batch_month <= a.batch_month
  GROUP BY ALL
)
SELECT batch_month, hospcode, inserted, updated, stale, count(*) AS stored_visits,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS stored_price
FROM afterwards
GROUP BY ALL
