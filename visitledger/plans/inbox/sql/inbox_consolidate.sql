-- uses: newest_visits
SELECT hospcode, vn, file_id, row_no, export_stamp, date_serv, pid, cost, price, count_diag_use,
       doctor_dm, n_rows, n_versions
FROM newest_visits
