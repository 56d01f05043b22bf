WITH steps AS (
    SELECT
        client_id,
        discount_code,
        fact_date + 1 AS gap_start,
        lead(fact_date) OVER (PARTITION BY client_id, discount_code ORDER BY fact_date) - 1 AS gap_end
    FROM gold_facts
    WHERE discount_code <> ''
),
client_days AS (
    SELECT DISTINCT client_id, fact_date FROM gold_facts
)
SELECT s.*, (gap_end - gap_start + 1)::INT AS gap_days, (gap_days - count(fact_date))::INT AS client_silent_days
FROM steps s LEFT JOIN client_days d ON d.client_id = s.client_id AND fact_date BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end
GROUP BY s.client_id, discount_code, gap_start, gap_end
