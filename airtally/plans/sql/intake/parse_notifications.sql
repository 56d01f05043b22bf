SELECT message_id, record_no, bucket_name, object_key, file_hash, object_version_id, object_size, event_time
FROM storage_records
