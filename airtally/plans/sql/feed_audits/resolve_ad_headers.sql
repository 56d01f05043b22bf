WITH layouts AS (
    SELECT batch_id, headers, count(*) AS row_count FROM ad_rows GROUP BY ALL
),
located AS (
    SELECT
        *,
        [
            list_position(names, name) FOR name IN ['date', 'report_date', 'period_start', 'created_at', 'sale_date']
        ] AS dates_at,
        coalesce(
            list_position(names, 'revenue'), list_position(names, 'sales'), list_position(names, 'earnings')
        ) AS revenue_at,
        coalesce(list_position(names, 'orders'), list_position(names, 'units')) AS orders_at,
        list_position(names, 'impressions') AS impressions_at,
        coalesce(list_position(names, 'discount_code'), list_position(names, 'code')) AS code_at,
        coalesce(list_position(names, 'show_name'), list_position(names, 'show')) AS show_at,
        dates_at || [revenue_at, orders_at, impressions_at, code_at, show_at] AS used
    FROM (SELECT *, [lower(trim(header, ' ')) FOR header IN headers] AS names FROM layouts)
)
SELECT
    batch_id,
    coalesce(array_to_string(headers, '|'), '') AS header_text,
    coalesce(array_to_string([headers[place] FOR place IN dates_at], '|'), '') AS date_columns,
    headers[revenue_at] AS revenue_column,
    headers[orders_at] AS orders_column,
    headers[impressions_at] AS impressions_column,
    headers[code_at] AS code_column,
    headers[show_at] AS show_column,
    coalesce(
        array_to_string(list_filter(headers, lambda header, place: NOT list_contains(used, place)), '|'), ''
    ) AS unused_columns,
    row_count
FROM located
