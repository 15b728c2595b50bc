-- The ids of the users with more than 50 events.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
)
SELECT user_id FROM clean GROUP BY user_id HAVING count(*) > 50
