-- uses: eligible_visits, masked_visit_header
SELECT hospcode, count(*) AS visits, count(DISTINCT look) AS n_groups,
       count(*) FILTER (people = 1) AS singled_out, count(*) FILTER (people < 5) AS below_five,
       avg(1 / people) AS mean_risk
FROM (
  SELECT hospcode, (vstdate, patient_pname, h.sex, nation) AS look,
         count(DISTINCT coalesce(pid, 'none')) OVER (PARTITION BY hospcode, look) AS people
  FROM eligible_visits JOIN masked_visit_header h USING (hospcode, vn))
GROUP BY ALL
