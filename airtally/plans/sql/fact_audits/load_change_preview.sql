WITH sides AS (
    SELECT false AS is_new, * FROM gold_facts
    UNION ALL BY NAME SELECT true AS is_new, * FROM loaded_rows
)
SELECT
    fact_date,
    client_id,
    coalesce(discount_code, '') AS discount_code,
    coalesce(show_name, '') AS show_name,
    CASE
        WHEN bool_and(is_new) THEN 'insert'
        WHEN NOT bool_or(is_new) THEN 'delete'
        WHEN count(run_no) > 0 THEN 'replace'
    END AS change_kind,
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows,
    sum(revenue) FILTER (NOT is_new) AS old_revenue,
    sum(revenue) FILTER (is_new) AS new_revenue
FROM sides
GROUP BY 1, 2, 3, 4
HAVING change_kind IS NOT NULL
