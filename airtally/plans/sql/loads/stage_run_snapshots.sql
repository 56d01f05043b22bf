SELECT
    client_id,
    run_no,
    if(client_id = 'adscribe', 'fact_adscribe', 'fact_uploads') AS target_table,
    count(*) AS row_count,
    min(fact_date) AS first_date,
    max(fact_date) AS last_date,
    sum(revenue) AS revenue,
    count(*) FILTER (
        strlen(client_id) > 64
        OR strlen(discount_code) > 256
        OR strlen(show_name) > 512
        OR strlen(source_file) > 1024
        OR strlen(run_id) > 128
    ) AS too_wide_rows,
    too_wide_rows = 0 AS loadable
FROM staged_facts
GROUP BY client_id, run_no
