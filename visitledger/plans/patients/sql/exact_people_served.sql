-- The true counts that approx_people_served estimates.
-- uses: citizen_ids
SELECT hospcode, strftime(vstdate, '%Y-%m') AS service_month, count(DISTINCT citizen_id) AS people
FROM ovst JOIN citizen_ids USING (hospcode, hn)
WHERE vstdate IS NOT NULL
GROUP BY CUBE (hospcode, service_month)
