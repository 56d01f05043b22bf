-- Each batch with every pattern of its client, and the input for it if there is one.
SELECT b.*, p.file_type, p.place, p.is_required, i.object_key, i.size_bytes, i.modified_at, i.file_hash
FROM (SELECT DISTINCT client_id, batch_id, key_prefix FROM routed_files) b
JOIN client_patterns p USING (client_id)
LEFT JOIN latest_file_per_role i USING (client_id, batch_id, file_type)
