WITH due_rejects AS (
    SELECT * FROM all_rejects SEMI JOIN due_batches USING (client_id, batch_id)
)
SELECT
    client_id,
    (SELECT count(*) FROM due_batches WHERE client_id = c.client_id) AS committed_batches,
    (SELECT count(*) FROM new_ledger_entries WHERE client_id = c.client_id) AS ledger_rows,
    (SELECT count(*) FROM due_facts WHERE client_id = c.client_id) AS curated_rows,
    (SELECT count(*) FROM due_rejects WHERE client_id = c.client_id) AS quarantined_rows,
    (SELECT count(*) FROM ingest_landing_zone WHERE client_id = c.client_id) AS gold_rows,
    (SELECT coalesce(sum(revenue), 0) FROM ingest_landing_zone WHERE client_id = c.client_id) AS gold_revenue
FROM feed_configs c
