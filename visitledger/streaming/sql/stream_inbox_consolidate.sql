-- uses: newest_visits
SELECT hospcode, vn, file_id, row_no, export_stamp, date_serv, pid, price, count_diag_use
FROM newest_visits
