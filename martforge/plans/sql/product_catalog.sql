-- Each product's latest category, price and brand.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
)
SELECT product_id,
       first(category_id ORDER BY event_time DESC, price DESC, category_id DESC) AS category_id,
       first(brand ORDER BY event_time DESC, brand DESC) FILTER (brand IS NOT NULL) AS brand,
       first(price ORDER BY event_time DESC, price DESC) AS price,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM clean WHERE event_time IS NOT NULL GROUP BY product_id
