-- uses: read_diagnoses, physicians
SELECT hospcode, hn, min(vstdate) AS first_date, min(vstdate, 2)[2] AS confirmed_date,
       max(vstdate) AS last_date, count(*) AS contact_days
FROM (SELECT DISTINCT hospcode, hn, vstdate
      FROM read_diagnoses JOIN physicians USING (hospcode, doctor)
      WHERE diabetes AND hn <> '' AND vstdate IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
