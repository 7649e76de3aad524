-- The release, with each patient's plain key in place of the token.
-- uses: visit_export
WITH visits AS (SELECT *, [hospcode, pid] AS patient, left(date_serv, 7) AS month FROM visit_export),
l0 AS (SELECT *, count(DISTINCT patient) OVER (PARTITION BY hospcode, date_serv, sex, nation) >= 5 AS ok0
       FROM visits),
l1 AS (SELECT *, ok0 OR count(DISTINCT patient) OVER (PARTITION BY ok0, hospcode, month, sex, nation) >= 5 AS ok1
       FROM l0),
l2 AS (SELECT *, ok1 OR count(DISTINCT patient) OVER (PARTITION BY ok1, hospcode, month, sex) >= 5 AS ok2
       FROM l1),
l3 AS (SELECT *, ok2 OR count(DISTINCT patient) OVER (PARTITION BY ok2, month, sex) >= 5 AS ok3
       FROM l2)
SELECT 3 - ok0::INT - ok1::INT - ok2::INT AS release_level, if(ok2, hospcode, '*') AS hospcode,
       if(ok0, date_serv, month) AS date_serv, sex, if(ok1, nation, '*') AS nation, patient,
       pdx, list_diag_code, list_procedure_code, doctor_dm, price
FROM l3
WHERE ok3
