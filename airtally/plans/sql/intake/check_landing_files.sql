WITH first_patterns AS (
    SELECT object_key, file_type, is_required
    FROM served_patterns
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY place) = 1
)
SELECT
    object_key,
    coalesce(f.client_id, 'unknown') AS client_id,
    regexp_replace(object_key, '[^/]*$', '') AS folder,
    coalesce(p.file_type, 'unknown') AS file_type,
    CASE
        WHEN f.client_id IS NULL THEN 'unknown_client'
        WHEN NOT starts_with(object_key, key_prefix) THEN 'bad_prefix'
        WHEN p.file_type IS NULL THEN 'unknown_type'
        WHEN is_required AND size_bytes = 0 THEN 'zero_bytes'
    END AS violation
FROM routed_files f LEFT JOIN first_patterns p USING (object_key)
