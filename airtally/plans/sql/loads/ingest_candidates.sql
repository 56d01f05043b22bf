-- Gold rows and due facts, each with the part of its date that a batch replaces as one.
WITH all_rows AS (
    SELECT * FROM due_facts
    UNION ALL BY NAME SELECT * EXCLUDE (source_file, run_id, loaded_at) FROM gold_facts
)
SELECT r.*, if(strategy = 'delete_insert', [], [coalesce(discount_code, ''), coalesce(show_name, '')]) AS unit
FROM all_rows r LEFT JOIN feed_configs USING (client_id)
