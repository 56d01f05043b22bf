SELECT *
FROM report_rows
WHERE client_id = 'beta' AND fact_date BETWEEN DATE '2024-01-01' AND DATE '2024-04-15'
ORDER BY fact_date DESC, discount_code, show_name
LIMIT 1000
