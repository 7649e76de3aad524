-- The manifest of the delivered files, without their names.
-- uses: visit_export
SELECT hospcode, part_no, count(*) AS n_rows, min(hdc_date) AS first_vn, max(hdc_date) AS last_vn,
       sum(len(list_filter(cells, lambda c: c IS NULL)))::BIGINT AS null_cells,
       sum(len(list_filter(cells, lambda c: c = '')))::BIGINT AS empty_cells,
       sum(list_sum(list_transform(cells, lambda c: length(c))))::BIGINT AS total_chars,
       coalesce(sum(price::DECIMAL(18, 2)), 0)::DECIMAL(28, 2) AS total_price
FROM (SELECT hospcode, hdc_date, price, [*COLUMNS(*)] AS cells,
             ((row_number() OVER (PARTITION BY hospcode ORDER BY hdc_date) - 1) // 1048575 + 1)::INT AS part_no
      FROM visit_export)
GROUP BY ALL
