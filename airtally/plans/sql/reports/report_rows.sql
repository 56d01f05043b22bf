-- The performance report over all dates and clients.
SELECT
    fact_date,
    client_id,
    coalesce(discount_code, 'n/a') AS discount_code,
    coalesce(show_name, 'n/a') AS show_name,
    sum(COLUMNS(['revenue', 'order_count', 'new_orders', 'lapsed_orders', 'active_orders', 'impressions']))
FROM gold_facts
GROUP BY 1, 2, 3, 4
