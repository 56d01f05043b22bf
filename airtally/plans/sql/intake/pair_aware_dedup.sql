WITH typed AS (
    SELECT run_id, a.client_id, object_key, coalesce(arg_min(p.file_type, place), 'unknown') AS file_type, file_hash
    FROM dispatch_arrivals a
    LEFT JOIN client_patterns p ON p.client_id = a.client_id AND contains(lower(object_key), p.file_type)
    GROUP BY ALL
),
versions AS (
    SELECT client_id, file_type, content_hash AS file_hash, arg_max(partners, entry_no) AS partners
    FROM successful_entries
    GROUP BY ALL
),
latest AS (
    SELECT client_id, file_type, arg_max(content_hash, entry_no) AS latest_hash
    FROM client_patterns LEFT JOIN successful_entries USING (client_id, file_type)
    WHERE is_required
    GROUP BY ALL
),
compared AS (
    SELECT
        t.*,
        count(partners) > 0 AS seen,
        count(l.file_type) FILTER ((partners ->> l.file_type) IS DISTINCT FROM latest_hash) AS changed_partners
    FROM typed t
    LEFT JOIN versions USING (client_id, file_type, file_hash)
    LEFT JOIN latest l ON l.client_id = t.client_id AND l.file_type <> t.file_type
    GROUP BY ALL
)
SELECT
    * EXCLUDE (seen, changed_partners),
    CASE
        WHEN NOT seen THEN 'new_or_changed'
        WHEN changed_partners = 0 THEN 'same_file_hash_and_same_partner_hashes'
        ELSE 'same_file_hash_but_partner_changed'
    END AS dedup_reason,
    seen AND changed_partners = 0 AS already_processed
FROM compared
