WITH codes AS (
    SELECT
        client_id,
        date_trunc('month', fact_date)::DATE AS month_start,
        coalesce(discount_code, 'n/a') AS discount_code,
        round(sum(coalesce(revenue, 0)::DECIMAL(38, 8)), 2)::DOUBLE AS revenue,
        sum(order_count) AS order_count
    FROM gold_facts
    GROUP BY 1, 2, 3
)
SELECT
    client_id,
    month_start,
    (row_number() OVER (of_month ORDER BY revenue DESC, discount_code))::INT AS code_rank,
    discount_code,
    revenue,
    order_count,
    if(sum(revenue) OVER of_month > 1e-9, revenue / sum(revenue) OVER of_month, NULL) AS revenue_share
FROM codes
WINDOW of_month AS (PARTITION BY client_id, month_start)
QUALIFY code_rank <= 10
