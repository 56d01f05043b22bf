WITH versions AS (
    SELECT
        fact_date,
        client_id,
        coalesce(discount_code, '') AS discount_code,
        coalesce(show_name, '') AS show_name,
        run_no,
        sum(revenue) AS revenue,
        sum(order_count) AS order_count
    FROM staged_facts
    GROUP BY 1, 2, 3, 4, 5
)
SELECT
    * EXCLUDE (revenue, order_count),
    (row_number() OVER by_run)::INT AS version_no,
    revenue,
    order_count,
    lag(revenue) OVER by_run AS previous_revenue,
    lag(order_count) OVER by_run AS previous_order_count,
    lead(run_no) OVER by_run AS superseded_by
FROM versions
WINDOW by_run AS (PARTITION BY fact_date, client_id, discount_code, show_name ORDER BY run_no)
