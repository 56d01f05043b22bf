SELECT
    batch_id,
    fact_date,
    lower(trim(code, ' ')) AS discount_code,
    max(trim(item_id, ' ')) AS show_name,
    sum(amount) AS revenue,
    sum(order_total) AS order_count,
    if(sum(order_total) > 1e-9, sum(amount) / sum(order_total), NULL) AS revenue_per_order
FROM gamma_copies
WHERE accepted
GROUP BY ALL
