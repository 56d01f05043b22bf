WITH fingerprints AS (
    SELECT
        client_id,
        batch_id,
        string_agg(concat(file_type, ':', file_hash), '|' ORDER BY file_type) FILTER (is_required) AS fingerprint,
        bool_and(object_key IS NOT NULL OR NOT is_required) AS is_complete
    FROM batch_slots
    GROUP BY ALL
    HAVING count(object_key) > 0
)
SELECT
    *,
    min(batch_id) OVER (PARTITION BY client_id, fingerprint) AS first_batch_id,
    first_batch_id <> batch_id AS is_resend
FROM fingerprints
