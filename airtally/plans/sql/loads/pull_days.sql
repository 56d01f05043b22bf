-- The days of 2024 on which an ad pull is made, with the last date of its window.
SELECT moment::DATE AS as_of_date, least(as_of_date - 1, DATE '2024-04-15') AS window_end
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days (moment)
WHERE window_end >= DATE '2024-03-15'
