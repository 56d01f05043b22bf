SELECT
    run_id,
    client_id,
    folder,
    bucket_name,
    object_key,
    file_hash,
    object_version_id,
    object_size,
    event_time,
    received_at,
    count(*) OVER (PARTITION BY run_id) AS deliveries
FROM routed_records
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY received_at, message_id, record_no) = 1
