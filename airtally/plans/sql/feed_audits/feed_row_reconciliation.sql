SELECT
    client_id,
    batch_id,
    count(*) AS input_rows,
    count(*) FILTER (counted > 0) AS accepted_rows,
    count(*) FILTER (rejected) AS rejected_rows,
    count(*) FILTER (counted = 0 AND NOT rejected) AS lost_rows,
    sum(greatest(counted - 1, 0))::BIGINT AS extra_copies
FROM row_outcomes
GROUP BY ALL
