SELECT if(client_id = 'adscribe', 'fact_adscribe', 'fact_uploads') AS target_table, * EXCLUDE (run_no) FROM loaded_rows
