WITH airings AS (
    SELECT discount_code, fact_date, lower(trim(show_name, ' ')) AS show_key, impressions
    FROM gold_facts
    WHERE client_id = 'adscribe' AND impressions > 0 AND discount_code NOT IN ('', 'n/a') AND show_key <> ''
),
sales AS (
    SELECT *, row_number() OVER () AS sale_no FROM gold_facts WHERE client_id <> 'adscribe'
),
shares AS (
    SELECT
        client_id,
        show_key,
        coalesce(revenue, 0) AS revenue,
        order_count,
        coalesce(a.impressions / sum(a.impressions) OVER (PARTITION BY sale_no), 1) AS portion
    FROM sales s
    LEFT JOIN airings a ON a.discount_code = s.discount_code AND a.fact_date BETWEEN s.fact_date - 6 AND s.fact_date
)
SELECT
    client_id,
    show_key,
    sum(revenue * portion) AS attributed_revenue,
    sum(order_count * portion) AS attributed_orders
FROM shares
GROUP BY ALL
