-- Each input with the other required inputs of its batch.
SELECT i.client_id, i.batch_id, i.file_type, p.file_type AS partner_type, p.file_hash AS partner_hash
FROM latest_file_per_role i JOIN latest_file_per_role p USING (client_id, batch_id)
WHERE p.is_required AND p.file_type <> i.file_type
