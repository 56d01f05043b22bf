SELECT
    client_id,
    batch_id,
    CASE
        WHEN bool_or(NOT starts_with(s.object_key, key_prefix)) THEN 'bad_prefix'
        WHEN bool_or(is_required AND s.object_key IS NULL) THEN 'waiting'
        WHEN bool_or(NOT passed) THEN 'bad_header'
        WHEN bool_or(is_required AND size_bytes = 0) THEN 'zero_bytes'
        ELSE 'ready'
    END AS batch_status,
    coalesce(
        string_agg(file_type, ',' ORDER BY place) FILTER (is_required AND s.object_key IS NULL), ''
    ) AS missing_patterns,
    count(s.object_key)::INT AS input_count,
    max(modified_at) AS last_input_at
FROM batch_slots s LEFT JOIN header_contract_check USING (client_id, batch_id, file_type)
GROUP BY ALL
