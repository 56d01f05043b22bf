-- The facts of all four feeds.
SELECT 'beta' AS client_id, * FROM beta_feed_job
UNION ALL BY NAME SELECT 'alpha' AS client_id, * FROM alpha_feed_job
UNION ALL BY NAME SELECT 'gamma' AS client_id, * FROM gamma_feed_job
UNION ALL BY NAME SELECT 'adscribe' AS client_id, * FROM ad_feed_job
