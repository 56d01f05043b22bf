WITH on_storage AS (
    SELECT object_key, client_id, nullif(replace(etag, '"', ''), '') AS content_hash, true AS is_stored
    FROM routed_files
    WHERE client_id IS NOT NULL
),
announced AS (
    SELECT object_key, client_id, list(file_hash) AS hashes FROM routed_records GROUP BY ALL
),
recorded AS (
    SELECT DISTINCT client_id, content_hash, true AS is_recorded FROM successful_entries
)
SELECT
    object_key,
    client_id,
    CASE
        WHEN is_stored IS NULL THEN 'vanished'
        WHEN hashes IS NULL THEN 'unannounced'
        WHEN content_hash IS NULL THEN 'no_hash'
        WHEN NOT list_contains(hashes, content_hash) THEN 'other_version'
        ELSE 'announced'
    END AS file_state,
    coalesce(len(hashes), 0) AS announcements,
    is_recorded IS NOT NULL AS in_ledger
FROM on_storage
FULL JOIN announced USING (object_key, client_id)
LEFT JOIN recorded USING (client_id, content_hash)
WHERE object_key LIKE '%.csv'
