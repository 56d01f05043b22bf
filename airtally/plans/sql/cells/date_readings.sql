-- Every text that is a date, with the first format whose digits and separators it has and that gives a real moment.
WITH texts AS (
    SELECT order_date AS cell FROM alpha_orders
    UNION SELECT sale_date FROM beta_sales
    UNION SELECT sale_date FROM gamma_sales
    UNION SELECT unnest(cells) FROM ad_rows
),
formats (place, name) AS (
    VALUES
        (1, 'yyyy-MM-dd HH:mm:ss'),
        (2, 'yyyy-MM-dd'),
        (3, 'MM/dd/yyyy HH:mm:ss'),
        (4, 'MM/dd/yyyy'),
        (5, 'dd-MM-yyyy HH:mm:ss'),
        (6, 'dd-MM-yyyy'),
        (7, 'dd/MM/yyyy HH:mm:ss'),
        (8, 'dd/MM/yyyy'),
        (9, 'yyyy/MM/dd')
),
attempts AS (
    SELECT
        *,
        trim(cell, ' ') AS written,
        try(
            make_date(
                substr(written, strpos(name, 'yyyy'), 4)::INT,
                substr(written, strpos(name, 'MM'), 2)::INT,
                substr(written, strpos(name, 'dd'), 2)::INT
            )
        ) AS parsed_date
    FROM texts
    JOIN formats ON regexp_replace(trim(cell, ' '), '[0-9]', '9', 'g') = regexp_replace(name, '[a-zA-Z]', '9', 'g')
)
SELECT cell, arg_min(parsed_date, place) AS parsed_date, arg_min(name, place) AS date_format
FROM attempts
WHERE year(parsed_date) >= 1 AND written[12:13] < '24' AND written[15:16] < '60' AND written[18:19] < '60'
GROUP BY cell
