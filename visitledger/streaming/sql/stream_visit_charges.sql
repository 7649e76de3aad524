SELECT hospcode, vn, arrived_at, count(*) AS n_lines,
       coalesce(sum(sum_price), 0)::DECIMAL(28, 3) AS price, max(loaded_at) AS last_line_at
FROM (SELECT DISTINCT hospcode, vn, loaded_at AS arrived_at FROM ovst WHERE vn <> '')
JOIN opitemrece USING (hospcode, vn)
WHERE loaded_at BETWEEN arrived_at - INTERVAL 168 HOURS AND arrived_at + INTERVAL 168 HOURS
GROUP BY ALL
