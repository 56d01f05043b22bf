WITH labelled AS (
    SELECT
        *,
        coalesce(show_name, '') AS show_label,
        first(show_label) OVER (
            PARTITION BY client_id, fact_date, discount_code ORDER BY loaded_at DESC, show_label DESC
        ) AS current_show
    FROM gold_facts
    WHERE client_id IN ('beta', 'gamma') AND discount_code <> ''
)
SELECT
    client_id,
    fact_date,
    discount_code,
    count(DISTINCT show_label) AS label_count,
    current_show,
    coalesce(sum(revenue) FILTER (show_label = current_show), 0) AS current_revenue,
    count(*) FILTER (show_label <> current_show) AS stale_rows,
    coalesce(sum(revenue) FILTER (show_label <> current_show), 0) AS stale_revenue
FROM labelled
GROUP BY ALL
HAVING label_count > 1
