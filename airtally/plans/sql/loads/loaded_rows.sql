-- The gold rows after the load, with the number of the run that each came from.
SELECT * EXCLUDE (complete_at, loadable, unit)
FROM load_candidates
WHERE loadable
QUALIFY rank() OVER (PARTITION BY client_id, fact_date, unit ORDER BY run_no DESC NULLS LAST) = 1
