-- The codes that alpha's batches list.
SELECT DISTINCT batch_id, listed_code
FROM clean_lookups
WHERE listed_code <> '' AND batch_id IN (SELECT batch_id FROM alpha_orders)
