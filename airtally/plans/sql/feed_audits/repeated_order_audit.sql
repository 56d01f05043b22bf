SELECT
    trim(order_id, ' ') AS order_id,
    count(*) AS copies,
    count(DISTINCT batch_id) AS batch_count,
    copies - batch_count AS same_batch_repeats,
    count(DISTINCT (discount_code, fact_date, amount)) AS variants,
    min(batch_id) AS first_batch_id,
    max(batch_id) AS last_batch_id
FROM alpha_verdicts
WHERE trim(order_id, ' ') <> ''
GROUP BY trim(order_id, ' ')
HAVING count(*) > 1
