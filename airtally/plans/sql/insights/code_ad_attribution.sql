WITH sides AS (
    SELECT
        fact_date,
        discount_code,
        client_id = 'adscribe' AS is_ad,
        sum(impressions) AS impressions,
        sum(revenue) AS revenue,
        sum(order_count) AS order_count
    FROM gold_facts
    WHERE discount_code NOT IN ('', 'n/a')
    GROUP BY ALL
)
SELECT
    fact_date,
    discount_code,
    CASE WHEN s.is_ad IS NULL THEN 'ads_only' WHEN a.is_ad IS NULL THEN 'sales_only' ELSE 'both' END AS coverage,
    coalesce(a.impressions, 0) AS impressions,
    coalesce(a.revenue, 0) AS ad_revenue,
    coalesce(a.order_count, 0) AS ad_orders,
    coalesce(s.revenue, 0) AS sales_revenue,
    coalesce(s.order_count, 0) AS sales_orders,
    if(a.impressions > 1e-9, 1000 * sales_revenue / a.impressions, NULL) AS sales_per_thousand
FROM (SELECT * FROM sides WHERE is_ad) a
FULL JOIN (SELECT * FROM sides WHERE NOT is_ad) s USING (fact_date, discount_code)
