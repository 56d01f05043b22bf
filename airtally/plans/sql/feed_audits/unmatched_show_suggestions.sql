-- DuckDB measures edits in bytes, so the characters of each pair are first renamed to single bytes.
WITH listed AS (
    SELECT DISTINCT batch_id, show_key FROM clean_lookups WHERE show_key <> ''
),
sold AS (
    SELECT batch_id, lower(trim(show_name, ' ')) AS show_key, count(*) AS row_count FROM beta_sales GROUP BY ALL
),
unmatched AS (
    SELECT * FROM sold ANTI JOIN listed USING (batch_id, show_key) WHERE show_key <> ''
),
pairs AS (
    SELECT
        u.batch_id,
        u.show_key,
        l.show_key AS suggested_show,
        array_to_string(list_distinct(string_split(u.show_key || l.show_key, '')), '') AS alphabet,
        array_to_string([chr(place::INT) FOR place IN range(1, 128)], '') AS single_bytes
    FROM unmatched u JOIN listed l ON l.batch_id = u.batch_id AND abs(length(u.show_key) - length(l.show_key)) <= 2
),
nearest AS (
    SELECT
        batch_id,
        show_key,
        suggested_show,
        levenshtein(
            translate(show_key, alphabet, single_bytes), translate(suggested_show, alphabet, single_bytes)
        )::INT AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY batch_id, show_key ORDER BY edit_distance, suggested_show) = 1
)
SELECT * FROM unmatched LEFT JOIN nearest USING (batch_id, show_key)
