-- The entries that committing the due batches adds, apart from their run ids.
WITH partners AS (
    SELECT
        client_id,
        batch_id,
        file_type,
        string_agg(to_json(partner_type) || ':' || to_json(partner_hash), ',' ORDER BY partner_type) AS members
    FROM input_partners
    GROUP BY ALL
)
SELECT
    client_id,
    batch_id,
    file_type,
    file_hash AS content_hash,
    concat('s3://', bucket_name, '/', object_key) AS source_object,
    'SUCCESS' AS run_status,
    concat('{', members, '}') AS processed_with,
    batch_id = max(batch_id) OVER (PARTITION BY client_id, file_type) AS is_latest
FROM latest_file_per_role
JOIN due_batches USING (client_id, batch_id)
JOIN landing_files USING (object_key, batch_id)
LEFT JOIN partners USING (client_id, batch_id, file_type)
