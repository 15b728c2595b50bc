-- The number of categories that each user has touched.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_id, count(DISTINCT category_id) AS unique_categories FROM clean GROUP BY user_id
