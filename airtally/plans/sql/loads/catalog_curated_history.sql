SELECT
    client_id,
    fact_date,
    count(*) AS row_count,
    count(DISTINCT run_no) AS run_count,
    max(run_no) AS latest_run_no,
    sum(revenue) AS revenue
FROM staged_facts
GROUP BY ALL
