SELECT
    discount_code,
    count(*) AS order_count,
    sum(amount) AS revenue,
    count(DISTINCT batch_id) AS batch_count,
    min(fact_date) AS first_date,
    max(fact_date) AS last_date,
    discount_code IN (SELECT listed_code FROM alpha_lists) AS listed_elsewhere
FROM alpha_verdicts
WHERE NOT listed AND discount_code <> '' AND fact_date IS NOT NULL AND amount IS NOT NULL
GROUP BY discount_code
