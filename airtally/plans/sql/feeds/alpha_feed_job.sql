SELECT
    batch_id,
    fact_date,
    discount_code,
    sum(amount) AS revenue,
    count(*)::DOUBLE AS order_count,
    avg(amount) AS revenue_per_order
FROM alpha_verdicts
WHERE accepted
GROUP BY ALL
