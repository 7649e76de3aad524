-- uses: prices_by_diagnosis
SELECT *, quantile_disc(price, 0.25) OVER alike AS q1, quantile_disc(price, 0.75) OVER alike AS q3,
       count(*) OVER alike AS peers
FROM prices_by_diagnosis
WINDOW alike AS (PARTITION BY category)
QUALIFY peers >= 20 AND price > q3 + 3 * (q3 - q1)
