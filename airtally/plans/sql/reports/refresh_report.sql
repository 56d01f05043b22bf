WITH refreshed AS (
    SELECT *
    FROM (SELECT * FROM gold_facts UNION ALL BY NAME SELECT 'adscribe' AS client_id, * FROM ad_feed_job)
    QUALIFY rank() OVER (PARTITION BY client_id, fact_date ORDER BY batch_id DESC NULLS LAST) = 1
)
SELECT
    fact_date,
    client_id,
    coalesce(discount_code, 'n/a') AS discount_code,
    coalesce(show_name, 'n/a') AS show_name,
    sum(COLUMNS(['revenue', 'order_count', 'new_orders', 'lapsed_orders', 'active_orders', 'impressions']))
FROM refreshed
WHERE fact_date BETWEEN DATE '2024-03-16' AND DATE '2024-04-15'
GROUP BY 1, 2, 3, 4
ORDER BY 1 DESC, 2, 3, 4
LIMIT 1000
