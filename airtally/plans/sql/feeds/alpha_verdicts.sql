-- Every alpha order with what is read from it and whether it is accepted.
SELECT
    o.*,
    parsed_date AS fact_date,
    amount,
    lower(trim(o.code, ' ')) AS discount_code,
    l.listed_code IS NOT NULL AS listed,
    listed AND fact_date IS NOT NULL AND amount IS NOT NULL AS accepted
FROM alpha_orders o
LEFT JOIN date_readings d ON d.cell = o.order_date
LEFT JOIN amount_readings a ON a.cell = o.subtotal_price
LEFT JOIN (SELECT DISTINCT batch_id, listed_code FROM clean_lookups WHERE listed_code <> '') l
    ON l.batch_id = o.batch_id AND l.listed_code = lower(trim(o.code, ' '))
