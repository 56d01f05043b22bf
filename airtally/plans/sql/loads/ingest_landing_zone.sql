SELECT * EXCLUDE (unit)
FROM ingest_candidates
QUALIFY rank() OVER (PARTITION BY client_id, fact_date, unit ORDER BY batch_id DESC NULLS LAST) = 1
