-- The rejects of all four feeds, each with its cells on one line.
WITH listed AS (
    SELECT 'alpha' AS client_id, batch_id, reason, [order_id, code, order_date, subtotal_price, note] AS cells
    FROM alpha_quarantine
    UNION ALL
    SELECT
        'beta',
        batch_id,
        reason,
        [sale_date, show_name, promo_code, sales_amount, order_count, new_sales, lapsed_sales, active_sales]
    FROM beta_quarantine
    UNION ALL
    SELECT 'gamma', batch_id, reason, [id, sale_date, value_eur, item_id, units, code] FROM gamma_quarantine
    UNION ALL
    SELECT 'adscribe', batch_id, reason, [cell_text] FROM ad_quarantine
)
SELECT client_id, batch_id, reason, array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS cell_text
FROM listed
