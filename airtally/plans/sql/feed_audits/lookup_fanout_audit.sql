SELECT
    client_id,
    batch_id,
    lookup_key,
    count(*) AS input_rows,
    sum(counted)::BIGINT AS counted_rows,
    sum(amount) AS input_revenue,
    sum(amount * (counted - 1)) AS excess_revenue
FROM row_outcomes
WHERE counted > 1
GROUP BY ALL
