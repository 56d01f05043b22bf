WITH daily AS (
    SELECT
        discount_code,
        fact_date,
        client_id = 'adscribe' AS is_ad,
        sum(order_count) AS y,
        sum(impressions) / 1000 AS thousands
    FROM gold_facts
    WHERE discount_code NOT IN ('', 'n/a')
    GROUP BY ALL
),
tried AS (
    SELECT *, unnest(range(10)) / 10 AS decay FROM daily WHERE NOT is_ad
),
observations AS (
    SELECT
        t.discount_code,
        t.fact_date,
        decay,
        t.y,
        coalesce(sum(a.thousands * decay ** (t.fact_date - a.fact_date)), 0) AS x
    FROM tried t
    LEFT JOIN daily a ON a.is_ad AND a.discount_code = t.discount_code AND a.fact_date <= t.fact_date
    GROUP BY ALL
),
lines AS (
    SELECT
        discount_code,
        count(*) AS observed_days,
        decay,
        regr_intercept(y, x) AS base_orders,
        regr_slope(y, x) AS lift
    FROM observations
    GROUP BY ALL
    HAVING count(*) >= 28 AND max(x) - min(x) > 0.001
),
fits AS (
    SELECT l.*, avg((y - base_orders - lift * x) ** 2) AS mean_error
    FROM lines l JOIN observations USING (discount_code, decay)
    GROUP BY ALL
),
best AS (
    SELECT * FROM fits QUALIFY mean_error <= min(mean_error) OVER (PARTITION BY discount_code) * (1 + 1e-9)
)
SELECT * EXCLUDE (mean_error), sqrt(mean_error) AS rmse
FROM best
QUALIFY decay = min(decay) OVER (PARTITION BY discount_code)
