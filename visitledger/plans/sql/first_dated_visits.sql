-- Each visit, in the month of its earliest date.
SELECT hospcode, vn, strftime(min(vstdate), '%Y-%m') AS service_month
FROM ovst
WHERE vn <> '' AND vstdate IS NOT NULL
GROUP BY hospcode, vn
