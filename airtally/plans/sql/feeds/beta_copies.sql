-- Every beta sale once per matching lookup row and CRM row, with that copy's verdict.
WITH sales AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, lower(trim(show_name, ' ')) AS lookup_key FROM beta_sales
)
SELECT
    s.*,
    d.parsed_date AS fact_date,
    money.amount,
    coalesce(l.listed_code, lower(trim(s.promo_code, ' '))) AS discount_code,
    coalesce(ordered.amount, 0) AS order_total,
    (coalesce(newcomers.amount, 0) > 0)::INT AS is_new,
    (coalesce(lapsed.amount, 0) > 0)::INT AS is_lapsed,
    (coalesce(active.amount, 0) > 0)::INT AS is_active,
    is_new + is_lapsed + is_active AS segments,
    CASE
        WHEN l.batch_id IS NULL THEN 'BETA_SHOWS_AND_CODES_NO_MATCH'
        WHEN g.batch_id IS NOT NULL AND c.batch_id IS NULL THEN 'BETA_SALESFORCE_NO_MATCH'
        WHEN segments = 0 THEN 'BETA_NO_ACTIVE_SEGMENT_FOR_ORDER_SPLIT'
    END AS reason,
    reason IS NULL AND fact_date IS NOT NULL AND money.amount IS NOT NULL AND discount_code IS NOT NULL AS accepted
FROM sales s
LEFT JOIN date_readings d ON d.cell = s.sale_date
LEFT JOIN amount_readings money ON money.cell = s.sales_amount
LEFT JOIN amount_readings ordered ON ordered.cell = s.order_count
LEFT JOIN amount_readings newcomers ON newcomers.cell = s.new_sales
LEFT JOIN amount_readings lapsed ON lapsed.cell = s.lapsed_sales
LEFT JOIN amount_readings active ON active.cell = s.active_sales
LEFT JOIN clean_lookups l ON l.batch_id = s.batch_id AND l.show_key = s.lookup_key
LEFT JOIN (SELECT DISTINCT batch_id FROM crm_keys WHERE feed = 'beta') g ON g.batch_id = s.batch_id
LEFT JOIN crm_keys c ON c.feed = 'beta' AND c.batch_id = l.batch_id AND c.crm_key = l.show_key
