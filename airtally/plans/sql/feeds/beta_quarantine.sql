SELECT
    batch_id, reason, sale_date, show_name, promo_code, sales_amount, order_count, new_sales, lapsed_sales, active_sales
FROM beta_copies
WHERE reason IS NOT NULL
