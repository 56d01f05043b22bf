-- Every storage event of every distinct message, with the time that the message was received.
WITH messages AS (
    SELECT DISTINCT message_id, received_at, if(json_valid(payload), payload, '{}')::JSON -> '$.Records[*]' AS events
    FROM notifications
),
listed AS (
    SELECT message_id, received_at, unnest(events) AS event, generate_subscripts(events, 1) AS place FROM messages
),
members AS (
    SELECT
        *,
        event ->> '$.s3.bucket.name' AS bucket_name,
        regexp_extract_all(replace(event ->> '$.s3.object.key', '+', ' '), '%[[:xdigit:]]{2}|%|[^%]+') AS key_pieces
    FROM listed
    WHERE (event ->> '$.eventSource') = 'aws:s3'
)
SELECT
    message_id,
    (place - 1)::INT AS record_no,
    bucket_name,
    url_decode(coalesce(array_to_string([if(piece = '%', '%25', piece) FOR piece IN key_pieces], ''), ''))
        AS object_key,
    coalesce(try_cast(event ->> '$.s3.object.size' AS BIGINT), 0) AS object_size,
    coalesce(
        nullif(replace(event ->> '$.s3.object.eTag', '"', ''), ''), concat_ws(':', bucket_name, object_key, object_size)
    ) AS file_hash,
    coalesce(event ->> '$.s3.object.versionId', '') AS object_version_id,
    try_cast(event ->> '$.eventTime' AS TIMESTAMPTZ) AS event_time,
    received_at
FROM members
WHERE bucket_name IS NOT NULL AND key_pieces IS NOT NULL
