WITH shaped AS (
    SELECT
        *,
        regexp_replace(amount_text, '[₹$€£\s\v]', '', 'g') AS bare,
        CASE
            WHEN bare SIMILAR TO '-?[1-9]\d{0,2},\d{3}' THEN 'thousands_comma'
            WHEN bare SIMILAR TO '-?[1-9]\d{0,2}(\.\d{3})+,\d{2}' THEN 'european_grouping'
            WHEN bare SIMILAR TO '\(\d+(\.\d+)?\)' THEN 'bracketed'
        END AS shape
    FROM sales_cells
)
SELECT
    client_id,
    batch_id,
    shape,
    count(*) AS row_count,
    sum(coalesce(amount, 0)) AS amount_read,
    sum(
        CASE shape
            WHEN 'thousands_comma' THEN replace(bare, ',', '')::DOUBLE
            WHEN 'european_grouping' THEN replace(replace(bare, '.', ''), ',', '.')::DOUBLE
            ELSE -trim(bare, '()')::DOUBLE
        END
    ) AS amount_meant
FROM shaped LEFT JOIN amount_readings ON cell = amount_text
WHERE shape IS NOT NULL
GROUP BY ALL
