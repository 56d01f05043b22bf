WITH scoped AS (
    SELECT 'shown' AS kpi_scope, * FROM performance_report
    UNION ALL SELECT 'all', * FROM default_range_rows
)
SELECT
    kpi_scope,
    count(fact_date) AS row_count,
    coalesce(sum(revenue), 0) AS total_revenue,
    coalesce(sum(order_count), 0) AS total_orders,
    count(DISTINCT nullif(client_id, '')) AS client_count
FROM (VALUES ('shown'), ('all')) AS scopes (kpi_scope) LEFT JOIN scoped USING (kpi_scope)
GROUP BY ALL
