WITH daily AS (
    SELECT
        client_id,
        coalesce(discount_code, 'n/a') AS discount_code,
        fact_date,
        sum(coalesce(revenue, 0)) AS revenue,
        sum(order_count) AS order_count
    FROM gold_facts
    GROUP BY 1, 2, 3
)
SELECT
    client_id,
    discount_code,
    d.fact_date,
    d.revenue,
    sum(if(d.fact_date - past.fact_date < 7, past.revenue, 0)) AS revenue_7d,
    sum(if(d.fact_date - past.fact_date BETWEEN 7 AND 13, past.revenue, 0)) AS revenue_prior_7d,
    sum(past.revenue) AS revenue_31d,
    sum(past.order_count) AS orders_31d,
    if(orders_31d > 1e-9, revenue_31d / orders_31d, NULL) AS revenue_per_order_31d
FROM daily d JOIN daily past USING (client_id, discount_code)
WHERE d.fact_date - past.fact_date BETWEEN 0 AND 30
GROUP BY 1, 2, 3, 4
