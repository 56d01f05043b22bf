SELECT
    batch_id,
    CASE WHEN fact_date IS NULL THEN 'date' WHEN amount IS NULL THEN 'revenue' ELSE 'code' END AS cause,
    sale_date,
    show_name,
    promo_code,
    sales_amount,
    order_count
FROM beta_copies
WHERE reason IS NULL
WINDOW sale AS (PARTITION BY row_no)
QUALIFY NOT bool_or(accepted) OVER sale AND row_number() OVER sale = 1
