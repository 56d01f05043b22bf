-- The batches that a backfill runs.
SELECT client_id, batch_id, strategy FROM plan_backfill WHERE decision = 'run'
