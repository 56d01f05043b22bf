-- The stored files with the settings of their client, which are null for a stray.
SELECT *
FROM landing_files
LEFT JOIN feed_configs ON client_id = if(object_key LIKE 'raw/%', lower(split_part(object_key, '/', 2)), NULL)
WHERE object_key NOT LIKE '%/'
