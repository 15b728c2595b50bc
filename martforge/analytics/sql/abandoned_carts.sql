-- The sessions that ended with products left in the cart.
WITH clean AS (
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND NOT isnan(price)
), steps AS (
    SELECT * FROM clean WHERE event_time IS NOT NULL AND user_session IS NOT NULL
), latest_carts AS (
    SELECT * FROM steps WHERE event_type = 'cart'
    QUALIFY row_number() OVER (PARTITION BY user_id, user_session, product_id ORDER BY event_time DESC, price DESC) = 1
)
SELECT user_id, user_session, count(*) AS products_left, sum(price) AS cart_value, max(event_time) AS last_cart_time
FROM latest_carts AS cart
WHERE NOT EXISTS (
    FROM steps AS later
    WHERE later.user_id = cart.user_id AND later.user_session = cart.user_session
      AND later.product_id = cart.product_id AND later.event_time >= cart.event_time
      AND later.event_type IN ('purchase', 'remove_from_cart')
)
GROUP BY ALL
