SELECT
    client_id,
    batch_id,
    batch_status,
    file_type,
    concat('s3://', bucket_name, '/', object_key) AS source_object,
    CASE
        WHEN NOT starts_with(object_key, key_prefix) THEN 'bad_prefix'
        WHEN NOT passed THEN 'bad_header'
        WHEN is_required AND size_bytes = 0 THEN 'zero_bytes'
    END AS fault,
    concat_ws(' ', 'batch', batch_id, file_type, if(fault = 'bad_header', 'lacks ' || missing_columns, NULL)) AS detail
FROM latest_file_per_role
JOIN check_batch_readiness USING (client_id, batch_id)
JOIN routed_files USING (client_id, batch_id, object_key, size_bytes)
LEFT JOIN header_contract_check USING (client_id, batch_id, file_type, object_key)
WHERE batch_status <> 'waiting' AND fault IS NOT NULL
