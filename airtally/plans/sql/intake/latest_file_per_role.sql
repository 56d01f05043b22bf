SELECT
    client_id,
    batch_id,
    file_type,
    is_required,
    object_key,
    size_bytes,
    modified_at,
    coalesce(
        nullif(replace(etag, '"', ''), ''),
        concat_ws(
            ':', bucket_name, object_key, size_bytes,
            strftime(make_timestamp(epoch_us(modified_at)), '%Y-%m-%d %H:%M:%S+00:00')
        )
    ) AS file_hash
FROM served_patterns
QUALIFY row_number() OVER (PARTITION BY client_id, batch_id, file_type ORDER BY modified_at DESC, object_key) = 1
