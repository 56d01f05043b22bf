SELECT
    batch_id,
    fact_date,
    discount_code,
    max(trim(show_name, ' ')) AS show_name,
    sum(amount) AS revenue,
    sum(order_total) AS order_count,
    sum(order_total * is_new / segments) AS new_orders,
    sum(order_total * is_lapsed / segments) AS lapsed_orders,
    sum(order_total * is_active / segments) AS active_orders,
    if(sum(order_total) > 1e-9, sum(amount) / sum(order_total), NULL) AS revenue_per_order
FROM beta_copies
WHERE accepted
GROUP BY ALL
