-- Every user's activity, breadth and mean price.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_id, count(*) AS user_events, count(DISTINCT category_id) AS unique_categories,
       avg(price) AS avg_check, count(*) > 50 AS is_heavy
FROM clean GROUP BY user_id
