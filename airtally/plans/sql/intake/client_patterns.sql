-- One row per client and pattern, in configured order.
SELECT
    client_id,
    unnest(required_patterns || optional_patterns) AS file_type,
    generate_subscripts(required_patterns || optional_patterns, 1) AS place,
    list_contains(required_patterns, file_type) AS is_required
FROM feed_configs
