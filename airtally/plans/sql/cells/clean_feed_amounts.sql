SELECT client_id, amount_text, amount, count(*) AS row_count
FROM sales_cells LEFT JOIN amount_readings ON cell = amount_text
GROUP BY ALL
