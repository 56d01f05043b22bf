-- The date cell and the money cell of every client sale.
SELECT 'alpha' AS client_id, batch_id, order_date AS date_text, subtotal_price AS amount_text FROM alpha_orders
UNION ALL SELECT 'beta', batch_id, sale_date, sales_amount FROM beta_sales
UNION ALL SELECT 'gamma', batch_id, sale_date, value_eur FROM gamma_sales
