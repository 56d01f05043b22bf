WITH checked AS (
    SELECT
        client_id,
        run_no,
        unnest(['client_id', 'discount_code', 'show_name', 'source_file', 'run_id']) AS column_name,
        unnest([client_id, discount_code, show_name, source_file, run_id]) AS value,
        unnest([64, 256, 512, 1024, 128]) AS width
    FROM staged_facts
)
SELECT client_id, run_no, column_name, value, strlen(value)::INT AS value_bytes, width, count(*) AS row_count
FROM checked
WHERE value_bytes > width
GROUP BY ALL
