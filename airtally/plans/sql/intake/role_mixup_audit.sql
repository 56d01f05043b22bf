WITH longest AS (
    SELECT *
    FROM served_patterns
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY length(file_type) DESC, place) = 1
),
intended AS (
    SELECT client_id, batch_id, file_type, first(object_key ORDER BY modified_at DESC, object_key) AS intended_key
    FROM longest
    GROUP BY ALL
)
SELECT client_id, batch_id, file_type, object_key AS chosen_key, intended_key
FROM latest_file_per_role LEFT JOIN intended USING (client_id, batch_id, file_type)
WHERE object_key IS DISTINCT FROM intended_key
