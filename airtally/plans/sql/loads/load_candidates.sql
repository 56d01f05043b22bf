-- Gold rows and staged rows, each with the part of its date that a run replaces as one.
WITH all_rows AS (
    SELECT * EXCLUDE (loaded_at) FROM gold_facts
    UNION ALL BY NAME
    SELECT * EXCLUDE (staged_at), max(staged_at) OVER (PARTITION BY client_id, run_no) AS complete_at FROM staged_facts
)
SELECT
    r.*,
    coalesce(loadable, true) AS loadable,
    if(strategy = 'delete_insert', [], [coalesce(discount_code, ''), coalesce(show_name, '')]) AS unit
FROM all_rows r
LEFT JOIN feed_configs USING (client_id)
LEFT JOIN stage_run_snapshots USING (client_id, run_no)
