SELECT * EXCLUDE (loaded_at, run_no, staged_at)
FROM (SELECT * FROM gold_facts UNION ALL BY NAME SELECT * FROM staged_facts)
WHERE client_id = 'adscribe'
QUALIFY rank() OVER (PARTITION BY fact_date ORDER BY run_no DESC NULLS LAST) = 1
