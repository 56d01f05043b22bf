WITH requests AS (
    SELECT *, unnest([0, 3, 30]) AS requested_days FROM pull_days
),
windows AS (
    SELECT *, greatest(window_end - (least(greatest(requested_days, 1), 7) - 1), DATE '2024-03-15') AS window_start
    FROM requests
)
SELECT
    as_of_date,
    requested_days,
    window_start,
    window_end,
    count(fact_date) AS row_count,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(impressions), 0) AS impressions
FROM windows LEFT JOIN ad_spots ON fact_date BETWEEN window_start AND window_end
GROUP BY ALL
