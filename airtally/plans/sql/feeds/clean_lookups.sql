-- Lookup rows as they are matched.
SELECT batch_id, lower(trim(show_name, ' ')) AS show_key, lower(trim(code, ' ')) AS listed_code FROM code_lookups
