WITH proofs AS (
    SELECT i.client_id, i.batch_id, i.file_type, entry_no
    FROM latest_file_per_role i
    LEFT JOIN input_partners USING (client_id, batch_id, file_type)
    JOIN successful_entries e
        ON e.client_id = i.client_id AND e.file_type = i.file_type AND e.content_hash = i.file_hash
    GROUP BY ALL
    HAVING bool_and((partners ->> partner_type) IS NOT DISTINCT FROM partner_hash)
),
done AS (
    SELECT DISTINCT client_id, batch_id, file_type, true AS is_done FROM proofs
)
SELECT
    client_id,
    batch_id,
    if(count(is_done) = count(*), 'skip', 'run') AS decision,
    (count(*) - count(is_done))::INT AS pending_inputs,
    sum(size_bytes)::BIGINT AS total_bytes,
    strategy
FROM latest_file_per_role
JOIN check_batch_readiness USING (client_id, batch_id)
JOIN feed_configs USING (client_id)
LEFT JOIN done USING (client_id, batch_id, file_type)
WHERE batch_status = 'ready'
GROUP BY ALL
