-- Each file with every pattern that its key contains.
SELECT * FROM routed_files JOIN client_patterns USING (client_id) WHERE contains(lower(object_key), file_type)
