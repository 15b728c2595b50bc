-- The prices that are not positive, or off their product's median by a factor of more than five.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), medians AS (
    SELECT product_id, quantile_disc(price, 0.5) AS median_price FROM clean WHERE price > 0 GROUP BY product_id
), judged AS (
    SELECT product_id, price, median_price, count(*) AS events,
           CASE WHEN price <= 0 THEN 'nonpositive' WHEN price > 5 * median_price THEN 'too_high'
                WHEN 5 * price < median_price THEN 'too_low' END AS reason
    FROM clean LEFT JOIN medians USING (product_id) GROUP BY product_id, price, median_price
)
SELECT * FROM judged WHERE reason IS NOT NULL
