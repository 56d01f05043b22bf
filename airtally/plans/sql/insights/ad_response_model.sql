WITH observations AS (
    SELECT lower(trim(show_name, ' ')) AS show_key, fact_date, sum(impressions) / 1000 AS x, sum(order_count) AS y
    FROM gold_facts
    WHERE client_id = 'adscribe' AND impressions IS NOT NULL AND show_key <> ''
    GROUP BY ALL
)
SELECT
    show_key,
    count(*) AS observed_days,
    avg(y) - avg(x) * covar_pop(x, y) / var_pop(x) AS base_orders,
    covar_pop(x, y) / var_pop(x) AS orders_per_thousand,
    if(min(y) < max(y), corr(x, y) ** 2, NULL) AS r_squared
FROM observations
GROUP BY ALL
HAVING count(*) >= 7 AND min(x) < max(x)
