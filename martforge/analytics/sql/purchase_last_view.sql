-- Each purchase with the buyer's latest view of the product at or before it.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), purchases AS (
    SELECT user_id, product_id, event_time AS purchase_time, price AS purchase_price
    FROM clean WHERE event_type = 'purchase' AND event_time IS NOT NULL
), views AS (
    SELECT user_id, product_id, event_time AS view_time, max(price) AS view_price
    FROM clean WHERE event_type = 'view' AND event_time IS NOT NULL GROUP BY ALL
)
SELECT purchases.*, view_time, view_price, (epoch_us(purchase_time) - epoch_us(view_time)) / 1e6 AS seconds_to_buy
FROM purchases ASOF LEFT JOIN views
  ON purchases.user_id = views.user_id AND purchases.product_id = views.product_id AND purchase_time >= view_time
