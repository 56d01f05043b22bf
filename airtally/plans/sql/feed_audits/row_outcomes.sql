-- Every input row of every feed once: how often it counts in the facts, and whether it is rejected.
SELECT
    'beta' AS client_id,
    batch_id,
    lookup_key,
    amount,
    count(*) FILTER (accepted) AS counted,
    count(reason) > 0 AS rejected
FROM beta_copies
GROUP BY batch_id, lookup_key, amount, row_no
UNION ALL
SELECT 'gamma', batch_id, lookup_key, amount, count(*) FILTER (accepted), count(reason) > 0
FROM gamma_copies
GROUP BY batch_id, lookup_key, amount, row_no
UNION ALL
SELECT 'alpha', batch_id, NULL, amount, accepted::INT, NOT accepted FROM alpha_verdicts
UNION ALL
SELECT 'adscribe', batch_id, NULL, revenue, (fact_date IS NOT NULL)::INT, fact_date IS NULL FROM ad_spots
