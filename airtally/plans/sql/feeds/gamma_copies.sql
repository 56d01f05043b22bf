-- Every gamma sale once per matching CRM row, with that copy's verdict.
WITH sales AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, lower(trim(id, ' ')) AS lookup_key FROM gamma_sales
)
SELECT
    s.*,
    d.parsed_date AS fact_date,
    money.amount,
    coalesce(ordered.amount, 0) AS order_total,
    CASE
        WHEN g.batch_id IS NOT NULL AND c.batch_id IS NULL THEN 'GAMMA_SALESFORCE_NO_MATCH'
        WHEN fact_date IS NULL OR money.amount IS NULL THEN 'GAMMA_INVALID_DATE_OR_REVENUE'
    END AS reason,
    reason IS NULL AS accepted
FROM sales s
LEFT JOIN date_readings d ON d.cell = s.sale_date
LEFT JOIN amount_readings money ON money.cell = s.value_eur
LEFT JOIN amount_readings ordered ON ordered.cell = s.units
LEFT JOIN (SELECT DISTINCT batch_id FROM crm_keys WHERE feed = 'gamma') g ON g.batch_id = s.batch_id
LEFT JOIN crm_keys c ON c.feed = 'gamma' AND c.batch_id = s.batch_id AND c.crm_key = s.lookup_key
