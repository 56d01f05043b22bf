-- The report rows of the 31 days up to 15 April 2024.
SELECT * FROM report_rows WHERE fact_date BETWEEN DATE '2024-03-16' AND DATE '2024-04-15'
