WITH last_pulls AS (
    SELECT window_end AS fact_date, max(as_of_date) AS pulled_on FROM pull_days GROUP BY ALL
),
pulled AS (
    SELECT
        fact_date,
        discount_code,
        show_name,
        sum(revenue) AS revenue,
        sum(order_count) AS order_count,
        sum(impressions) AS impressions,
        pulled_on
    FROM ad_spots JOIN last_pulls USING (fact_date)
    GROUP BY ALL
)
SELECT * FROM pulled
UNION ALL
SELECT fact_date, discount_code, show_name, revenue, order_count, impressions, NULL
FROM gold_facts ANTI JOIN pulled USING (fact_date)
WHERE client_id = 'adscribe'
