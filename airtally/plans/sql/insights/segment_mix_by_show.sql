WITH weeks AS (
    SELECT
        coalesce(lower(trim(show_name, ' ')), 'n/a') AS show_key,
        date_trunc('week', fact_date)::DATE AS week_start,
        sum(coalesce(new_orders, 0)) AS new_orders,
        sum(coalesce(lapsed_orders, 0)) AS lapsed_orders,
        sum(coalesce(active_orders, 0)) AS active_orders
    FROM gold_facts
    WHERE client_id = 'beta'
    GROUP BY ALL
),
totalled AS (
    SELECT
        *,
        new_orders + lapsed_orders + active_orders AS show_total,
        sum(new_orders) OVER (PARTITION BY week_start) AS week_new,
        sum(show_total) OVER (PARTITION BY week_start) AS week_total
    FROM weeks
)
SELECT
    * EXCLUDE (show_total, week_new, week_total),
    if(show_total > 1e-9, new_orders / show_total, NULL) AS new_share,
    if(show_total > 1e-9, lapsed_orders / show_total, NULL) AS lapsed_share,
    if(show_total > 1e-9, active_orders / show_total, NULL) AS active_share,
    if(week_total > 1e-9 AND week_new > 1e-9, new_share * week_total / week_new, NULL) AS new_index
FROM totalled
