-- Every readable money or count cell with its number.
WITH texts AS (
    SELECT subtotal_price AS cell FROM alpha_orders
    UNION SELECT unnest([sales_amount, order_count, new_sales, lapsed_sales, active_sales]) FROM beta_sales
    UNION SELECT unnest([value_eur, units]) FROM gamma_sales
    UNION SELECT unnest(cells) FROM ad_rows
),
stripped AS (
    SELECT cell, regexp_replace(cell, '[₹$€£\s\v]', '', 'g') AS bare FROM texts
),
reduced AS (
    SELECT
        cell,
        regexp_replace(if(bare SIMILAR TO '-?\d+,\d+', replace(bare, ',', '.'), bare), '[^0-9.-]', '', 'g') AS digits
    FROM stripped
)
SELECT cell, try_cast(digits AS DOUBLE) AS amount FROM reduced WHERE digits SIMILAR TO '-?(\d+\.?\d*|\.\d+)'
