-- uses: dated_procedures
SELECT * FROM dated_procedures WHERE vstdate BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
