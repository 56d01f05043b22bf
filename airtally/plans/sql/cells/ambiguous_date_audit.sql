WITH slashed AS (
    SELECT
        client_id,
        batch_id,
        if(date_format LIKE 'MM%', month(parsed_date), day(parsed_date)) AS first_number,
        if(date_format LIKE 'MM%', day(parsed_date), month(parsed_date)) AS second_number
    FROM sales_cells JOIN date_readings ON cell = date_text
    WHERE date_format LIKE '__/__/yyyy%'
)
SELECT
    client_id,
    batch_id,
    count(*) AS slash_rows,
    count(*) FILTER (first_number > 12) AS day_first_rows,
    count(*) FILTER (second_number > 12) AS month_first_rows,
    count(*) FILTER (first_number <= 12 AND second_number <= 12 AND first_number <> second_number) AS ambiguous_rows,
    day_first_rows > month_first_rows AND ambiguous_rows > 0 AS suspect
FROM slashed
GROUP BY client_id, batch_id
