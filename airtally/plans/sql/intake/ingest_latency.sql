WITH waits AS (
    SELECT
        a.run_id,
        a.client_id,
        make_timestamp(epoch_us(received_at))::DATE AS arrival_date,
        min(epoch_us(updated_at) - epoch_us(received_at)) / 1e6 AS wait_seconds
    FROM dispatch_arrivals a
    LEFT JOIN successful_entries e
        ON e.client_id = a.client_id AND content_hash = file_hash AND updated_at >= received_at
    GROUP BY ALL
),
days AS (
    SELECT
        client_id,
        arrival_date,
        count(*) AS arrivals,
        count(wait_seconds) AS committed_arrivals,
        list(wait_seconds ORDER BY wait_seconds) FILTER (wait_seconds IS NOT NULL) AS ascending
    FROM waits
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ascending),
    ascending[(committed_arrivals + 1) // 2] AS median_seconds,
    ascending[(95 * committed_arrivals + 99) // 100] AS p95_seconds,
    ascending[-1] AS max_seconds
FROM days
