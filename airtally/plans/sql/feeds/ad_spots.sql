-- Every ad row with the fields read from it.
WITH named AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, [lower(trim(header, ' ')) FOR header IN headers] AS names FROM ad_rows
),
date_cells AS (
    SELECT
        row_no,
        unnest([1, 2, 3, 4, 5]) AS place,
        cells[list_position(names, unnest(['date', 'report_date', 'period_start', 'created_at', 'sale_date']))] AS cell
    FROM named
),
first_dates AS (
    SELECT row_no, arg_min(parsed_date, place) AS fact_date
    FROM date_cells JOIN date_readings USING (cell)
    GROUP BY row_no
),
located AS (
    SELECT
        *,
        coalesce(
            list_position(names, 'revenue'), list_position(names, 'sales'), list_position(names, 'earnings')
        ) AS revenue_at,
        coalesce(list_position(names, 'orders'), list_position(names, 'units')) AS orders_at,
        list_position(names, 'impressions') AS impressions_at,
        coalesce(list_position(names, 'discount_code'), list_position(names, 'code')) AS code_at,
        coalesce(list_position(names, 'show_name'), list_position(names, 'show')) AS show_at
    FROM named LEFT JOIN first_dates USING (row_no)
)
SELECT
    batch_id,
    headers,
    cells,
    fact_date,
    cells[code_at] AS code_cell,
    cells[show_at] AS show_cell,
    lower(trim(cells[code_at], ' ')) AS discount_code,
    trim(cells[show_at], ' ') AS show_name,
    if(revenue_at IS NULL, 0, money.amount) AS revenue,
    coalesce(ordered.amount, 0) AS order_count,
    coalesce(seen.amount, 0) AS impressions
FROM located
LEFT JOIN amount_readings money ON money.cell = cells[revenue_at]
LEFT JOIN amount_readings ordered ON ordered.cell = cells[orders_at]
LEFT JOIN amount_readings seen ON seen.cell = cells[impressions_at]
