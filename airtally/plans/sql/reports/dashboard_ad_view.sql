-- Quotients are rounded as the decimal numbers that they print as, so that 1.005 becomes 1.01.
SELECT
    fact_date,
    discount_code,
    show_name,
    revenue,
    order_count,
    impressions,
    round(if(order_count > 1e-9, revenue / order_count, NULL)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS revenue_per_order,
    round(if(impressions > 1e-9, revenue / impressions, NULL)::VARCHAR::DECIMAL(38, 22), 6)::DOUBLE
        AS revenue_per_impression,
    round(if(order_count > 1e-9, impressions / order_count, NULL)::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE
        AS impressions_per_order
FROM default_range_rows
WHERE client_id = 'adscribe'
