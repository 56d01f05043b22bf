SELECT
    client_id,
    batch_id,
    reason,
    count(*) AS rejected_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY client_id, batch_id) AS reason_share
FROM all_rejects
GROUP BY client_id, batch_id, reason
