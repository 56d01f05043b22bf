WITH waiting AS (
    SELECT batch_id, fact_date, discount_code, count(*)::DOUBLE AS order_count, sum(amount) AS revenue
    FROM alpha_verdicts
    WHERE NOT accepted AND fact_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, min(l.batch_id) AS released_by
FROM waiting w JOIN alpha_lists l ON l.listed_code = w.discount_code AND l.batch_id > w.batch_id
GROUP BY ALL
