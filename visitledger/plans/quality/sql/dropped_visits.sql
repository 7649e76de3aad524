SELECT * FROM (
  SELECT DISTINCT hospcode, vn, hn, vstdate, vstdate IS NULL AS no_date,
         NOT EXISTS (FROM ovst_seq o WHERE o.hospcode = v.hospcode AND o.vn = v.vn) AS no_seq,
         NOT EXISTS (FROM opdscreen o WHERE o.hospcode = v.hospcode AND o.vn = v.vn) AS no_screen,
         NOT EXISTS (FROM patient o WHERE o.hospcode = v.hospcode AND o.hn = v.hn) AS no_patient,
         NOT EXISTS (FROM person o WHERE o.hospcode = v.hospcode AND o.patient_hn = v.hn)
           AS no_person
  FROM ovst v)
WHERE no_date OR no_seq OR no_screen OR no_patient OR no_person
