SELECT * FROM default_range_rows ORDER BY fact_date DESC, client_id, discount_code, show_name LIMIT 1000
