WITH demands AS (
    SELECT client_id, unnest(required_columns, max_depth := 2) FROM feed_configs
),
headers AS (
    SELECT
        object_key,
        decode(encode(first_line)[1:16385], 'replace') AS probed,
        [
            regexp_replace(name, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')
            FOR name IN if(probed <> '', string_split(probed, ','), [])
        ] AS names
    FROM landing_files
),
compared AS (
    SELECT *, [name FOR name IN column_names IF NOT list_contains(names, name)] AS missing
    FROM latest_file_per_role JOIN demands USING (client_id, file_type) JOIN headers USING (object_key)
    WHERE len(column_names) > 0
)
SELECT
    client_id,
    batch_id,
    file_type,
    object_key,
    len(names)::INT AS header_count,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    len(missing) = 0 AS passed
FROM compared
