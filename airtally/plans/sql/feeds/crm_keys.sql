-- For each feed, the CRM rows that have one of its key headers, with the cleaned key.
WITH located AS (
    SELECT
        batch_id,
        cells,
        [lower(trim(header, ' ')) FOR header IN headers] AS names,
        coalesce(
            list_position(names, 'show'), list_position(names, 'show_name'), list_position(names, 'omaha showname')
        ) AS show_at,
        coalesce(list_position(names, 'id'), list_position(names, 'showid')) AS id_at
    FROM crm_rows
)
SELECT 'beta' AS feed, batch_id, lower(trim(cells[show_at], ' ')) AS crm_key FROM located WHERE show_at IS NOT NULL
UNION ALL
SELECT 'gamma', batch_id, lower(trim(cells[id_at], ' ')) FROM located WHERE id_at IS NOT NULL
