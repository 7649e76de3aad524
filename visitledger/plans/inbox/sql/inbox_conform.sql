WITH cells AS (
  SELECT file_id, row_no,
         nullif(trim(COLUMNS(* EXCLUDE (file_id, row_no, received_at)), ' '), '')
  FROM export_inbox
), days AS (
  SELECT *, list_transform([start_date, stop_date, date_serv], lambda cell: CASE
      WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001' THEN try_cast(cell AS DATE)
      WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') AND cell[-4:] > '0543'
        THEN try(make_date(split_part(cell, '/', 3)::INT - 543, split_part(cell, '/', 2)::INT,
                           split_part(cell, '/', 1)::INT))
    END) AS dates,
    list_transform([replace(cost, ',', ''), replace(price, ',', '')], lambda cell:
      if(regexp_full_match(cell, '-?\d{1,16}(\.\d\d?)?'), try_cast(cell AS DECIMAL(18, 2)), NULL)
    ) AS amounts,
    list_transform([count_diag_use, count_procedure_use, count_drug_use, doctor_dm], lambda cell:
      if(regexp_full_match(cell, '\d{1,9}'), try_cast(cell AS INT), NULL)) AS counts,
    list_transform([list_diag_code, pdx, list_procedure_code], lambda cell:
      regexp_extract_all(coalesce(cell, ''), '[^,]+')) AS codes
  FROM cells
), typed AS (
  SELECT file_id, row_no,
         if(regexp_full_match(hospcode, '\d{1,5}'), lpad(hospcode, 5, '0'), NULL) AS hospcode,
         if(regexp_full_match(hdc_date, '\d+'), hdc_date, NULL) AS vn,
         if(regexp_full_match(export_stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            AND export_stamp >= '0001', try_cast(export_stamp AS TIMESTAMP), NULL) AS export_stamp,
         dates[1] AS start_date, dates[2] AS stop_date, dates[3] AS date_serv,
         if(regexp_full_match(pid, '\d{1,9}'), lpad(pid, 9, '0'), NULL) AS pid,
         amounts[1] AS cost, amounts[2] AS price,
         counts[1] AS count_diag_use, counts[2] AS count_procedure_use,
         counts[3] AS count_drug_use, counts[4] AS doctor_dm,
         codes[1] AS diag_codes, codes[2] AS pdx_codes, codes[3] AS procedure_codes
  FROM days
)
SELECT t.*,
       list_aggregate([
         if(t.cost IS NULL AND c.cost IS NOT NULL, 'cost', NULL),
         if(t.count_diag_use IS NULL AND c.count_diag_use IS NOT NULL, 'count_diag_use', NULL),
         if(t.count_drug_use IS NULL AND c.count_drug_use IS NOT NULL, 'count_drug_use', NULL),
         if(t.count_procedure_use IS NULL AND c.count_procedure_use IS NOT NULL,
            'count_procedure_use', NULL),
         if(t.date_serv IS NULL, 'date_serv', NULL),
         if(t.doctor_dm IS NULL AND c.doctor_dm IS NOT NULL, 'doctor_dm', NULL),
         if(t.export_stamp IS NULL, 'export_stamp', NULL),
         if(t.hospcode IS NULL, 'hospcode', NULL),
         if(t.pid IS NULL AND c.pid IS NOT NULL, 'pid', NULL),
         if(t.price IS NULL AND c.price IS NOT NULL, 'price', NULL),
         if(t.start_date IS NULL, 'start_date', NULL),
         if(t.stop_date IS NULL, 'stop_date', NULL),
         if(t.vn IS NULL, 'vn', NULL)], 'string_agg', ',') AS problems,
       (t.hospcode || t.vn || t.export_stamp || t.start_date || t.stop_date || t.date_serv)
         IS NOT NULL AS accepted
FROM typed t JOIN cells c USING (file_id, row_no)
