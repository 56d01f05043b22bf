-- The first file also holds the undated rows. Files of different days are equal only if both are empty.
WITH landed AS (
    SELECT
        coalesce(fact_date, DATE '2024-03-15') AS window_end,
        count(*) AS file_rows,
        count(*) - count(fact_date) AS undated_rows,
        count(DISTINCT [if(code_cell = '', NULL, discount_code), if(show_cell = '', NULL, show_name)])
            FILTER (fact_date IS NOT NULL) AS facts,
        sum(revenue) FILTER (fact_date IS NOT NULL) AS revenue
    FROM ad_spots
    GROUP BY ALL
),
old AS (
    SELECT fact_date AS window_end, count(*) AS old_rows, sum(revenue) AS old_revenue
    FROM gold_facts
    WHERE client_id = 'adscribe'
    GROUP BY ALL
),
pulls AS (
    SELECT *, as_of_date = min(as_of_date) OVER (PARTITION BY if(file_rows > 0, window_end, NULL)) AS is_first
    FROM pull_days LEFT JOIN landed USING (window_end) LEFT JOIN old USING (window_end)
)
SELECT
    moment::DATE AS as_of_date,
    CASE
        WHEN window_end IS NULL THEN 'out_of_season'
        WHEN NOT is_first THEN 'already_processed'
        WHEN facts > 0 THEN 'loaded'
        ELSE 'skipped_no_load_rows'
    END AS pull_status,
    'raw/adscribe/' || window_end || '/adscribe_' || window_end || '_' || window_end || '.csv' AS object_key,
    coalesce(file_rows, 0) AS file_rows,
    coalesce(facts * is_first::INT, 0) AS curated_rows,
    coalesce(undated_rows * is_first::INT, 0) AS quarantined_rows,
    coalesce(is_first::BIGINT, 0) AS ledger_rows,
    coalesce(if(facts > 0, facts, old_rows), 0) AS gold_rows,
    coalesce(if(facts > 0, revenue, old_revenue), 0) AS gold_revenue
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days (moment)
LEFT JOIN pulls ON pulls.as_of_date = moment::DATE
