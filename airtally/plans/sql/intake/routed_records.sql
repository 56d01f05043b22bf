-- The storage records of configured clients, with folder and run id.
SELECT
    r.*,
    client_id,
    regexp_replace(object_key, '[^/]*$', '') AS folder,
    if(object_version_id = '', file_hash, object_version_id) AS identity_token,
    trim(regexp_replace(lower(split_part(object_key, '/', -1)), '[^a-z0-9-]', '-', 'g'), '-')[:28] AS slug,
    sha1(concat_ws(':', client_id, object_key, identity_token))[:28] AS digest,
    concat_ws('-', client_id, if(slug = '', 'file', slug), digest)[:80] AS run_id
FROM storage_records r JOIN feed_configs ON client_id = lower(split_part(object_key, '/', 2))
WHERE split_part(object_key, '/', 1) = 'raw'
