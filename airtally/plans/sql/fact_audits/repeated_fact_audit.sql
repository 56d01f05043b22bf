SELECT
    fact_date,
    client_id,
    coalesce(discount_code, '') AS discount_code,
    coalesce(show_name, '') AS show_name,
    count(*) AS row_count,
    count(DISTINCT run_id) AS run_count,
    sum(revenue) AS revenue,
    max(revenue) AS largest_row_revenue
FROM gold_facts
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
