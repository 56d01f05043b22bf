SELECT client_id, date_text, parsed_date, date_format, count(*) AS row_count
FROM sales_cells LEFT JOIN date_readings ON cell = date_text
GROUP BY ALL
