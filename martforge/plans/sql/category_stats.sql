-- The price baseline and event count of every category.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), stats AS (
    SELECT category_id, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
           count(*) AS total_events
    FROM clean GROUP BY category_id
)
SELECT * FROM stats
