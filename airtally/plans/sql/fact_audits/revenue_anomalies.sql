WITH daily AS (
    SELECT client_id, discount_code, fact_date, round(sum(revenue::DECIMAL(38, 8)), 2)::DOUBLE AS revenue
    FROM gold_facts
    WHERE discount_code <> '' AND revenue IS NOT NULL
    GROUP BY ALL
),
centres AS (
    SELECT client_id, discount_code, median(revenue) AS median_revenue FROM daily GROUP BY ALL HAVING count(*) >= 14
),
spreads AS (
    SELECT client_id, discount_code, median_revenue, median(abs(revenue - median_revenue)) AS median_deviation
    FROM daily JOIN centres USING (client_id, discount_code)
    GROUP BY ALL
)
SELECT *, 0.6745 * (revenue - median_revenue) / median_deviation AS score
FROM daily JOIN spreads USING (client_id, discount_code)
WHERE median_deviation > 1e-9 AND abs(score) > 3.5
