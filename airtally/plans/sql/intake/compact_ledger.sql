SELECT
    client_id,
    file_type,
    content_hash,
    entry_no,
    run_id,
    source_object,
    processed_with,
    updated_at,
    count(*) OVER version AS write_count,
    entry_no = max(entry_no) OVER (PARTITION BY client_id, file_type) AS is_latest
FROM successful_entries
WINDOW version AS (PARTITION BY client_id, file_type, content_hash)
QUALIFY entry_no = max(entry_no) OVER version
