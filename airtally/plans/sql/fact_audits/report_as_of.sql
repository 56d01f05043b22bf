WITH earlier AS (
    SELECT *
    FROM load_candidates
    WHERE loadable AND (run_no IS NULL OR complete_at < TIMESTAMPTZ '2024-05-11 00:00:00+00')
    QUALIFY rank() OVER (PARTITION BY client_id, fact_date, unit ORDER BY run_no DESC NULLS LAST) = 1
),
states AS (
    SELECT false AS is_now, * FROM earlier
    UNION ALL BY NAME SELECT true AS is_now, * FROM loaded_rows
)
SELECT
    client_id,
    date_trunc('month', fact_date)::DATE AS month_start,
    count(*) FILTER (NOT is_now) AS rows_then,
    count(*) FILTER (is_now) AS rows_now,
    coalesce(sum(revenue) FILTER (NOT is_now), 0) AS revenue_then,
    coalesce(sum(revenue) FILTER (is_now), 0) AS revenue_now,
    coalesce(sum(order_count) FILTER (NOT is_now), 0) AS orders_then,
    coalesce(sum(order_count) FILTER (is_now), 0) AS orders_now
FROM states
GROUP BY ALL
