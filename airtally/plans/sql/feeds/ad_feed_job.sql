-- Quotients are rounded as the decimal numbers that they print as, so that 1.005 becomes 1.01.
WITH sums AS (
    SELECT
        batch_id,
        fact_date,
        discount_code,
        show_name,
        sum(revenue) AS revenue,
        sum(order_count) AS order_count,
        sum(impressions) AS impressions,
        if(sum(order_count) > 1e-9, sum(revenue) / sum(order_count), NULL)::VARCHAR AS revenue_per_order,
        if(sum(impressions) > 1e-9, sum(revenue) / sum(impressions), NULL)::VARCHAR AS revenue_per_impression,
        if(sum(order_count) > 1e-9, sum(impressions) / sum(order_count), NULL)::VARCHAR AS impressions_per_order
    FROM ad_spots
    WHERE fact_date IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE (
    round(revenue_per_order::DECIMAL(38, 20), 2)::DOUBLE AS revenue_per_order,
    round(revenue_per_impression::DECIMAL(38, 22), 6)::DOUBLE AS revenue_per_impression,
    round(impressions_per_order::DECIMAL(38, 20), 6)::DOUBLE AS impressions_per_order
)
FROM sums
